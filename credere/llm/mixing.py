"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent and normalised.
Exponent 1 leaves the corpus as it is, 0 gives all sources equal weight. The
exponent is found by bisection: as close to 1 as the wanted entropy allows, and no
lower than the limit on repetition permits.

The weights become a stream of numbered blocks. Each pass over a source is a new
random permutation, passes follow each other at the source's own pace, and the
stream is cut so that every block holds the sources in their target weights. The
total is the smallest in which every document occurs at least once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.joins import broadcast_if_small
from credere.llm.common import WORD, saved, unused

#: Share of the largest possible entropy (all sources equal) to reach.
TARGET_EVENNESS = 0.95
#: Largest mean number of times that a source's documents may occur.
MAX_REPEATS = 4.0
#: Tokens (words) in a block of the stream.
BLOCK_TOKENS = 1_000_000
#: Documents, about, in the groups that are searched for the end of an unfinished pass.
GROUP_DOCS = 1000
#: Exponents tried in one pass over the sources: five bisection steps at once.
GRID = 32


@dataclass(frozen=True)
class Mix:
    """The chosen exponent, the sum of the powered shares, and the stream's tokens."""

    exponent: float
    norm: float
    tokens: float


def choose_mix(sources: DataFrame, evenness: float = TARGET_EVENNESS, max_repeats: float = MAX_REPEATS) -> Mix:
    """Bisect the exponent over ``sources`` (``tokens`` per source, positive).

    The driver receives a few sums for each exponent, never the sources.
    """
    total, count, largest, smallest = sources.agg(
        F.sum("tokens"), F.count("*"), F.max("tokens"), F.min("tokens")).first()
    if not count:
        return Mix(1.0, 1.0, 0.0)
    share = F.col("tokens") / total
    wanted = evenness * math.log(count)

    def entropies(exponents: list[float]) -> list[float]:
        power = [F.pow(share, F.lit(x)) for x in exponents]
        row = sources.agg(*[F.sum(p) for p in power], *[F.sum(p * F.log(share)) for p in power]).first()
        n = len(exponents)
        return [math.log(row[i]) - exponents[i] * row[n + i] / row[i] for i in range(n)]

    low, high = 0.0, 1.0
    if entropies([1.0])[0] >= wanted:
        low = 1.0
    while high - low > 1e-6:
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        reached = max((i for i, h in enumerate(entropies(grid)) if h >= wanted), default=0)
        low, high = grid[reached], grid[min(reached + 1, GRID)]
    # The rarest source occurs (largest / smallest) ** (1 - exponent) times as often as the commonest.
    ratio = math.log(largest / smallest) if largest > smallest else 0.0
    exponent = max(low, 1 - math.log(max_repeats) / ratio) if ratio else low
    norm = sources.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    return Mix(exponent, norm, total * norm * (largest / total) ** (1 - exponent))


def _uniform(*columns: Column) -> Column:
    """A repeatable draw from [0, 1) for each row."""
    return (F.xxhash64(*columns).bitwiseAND(F.lit(2**52 - 1)) + F.lit(0.5)) / F.lit(float(2**52))


def mix_sources(
    docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text",
    evenness: float = TARGET_EVENNESS, max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS, seed: int = 1,
) -> DataFrame:
    """``docs``, each row as often as its source's weight asks, with a struct column ``mix`` (named anew
    if taken): ``n_tokens``, ``weight`` and ``repeats`` of the source, ``pass``, ``block``, and
    ``place``, the position in the stream from 0 to 1.

    Every row occurs at least once. Tokens are words. A missing source is a source
    of its own; a missing or empty text counts as one token, so that it takes part.
    """
    tokens, draw, group, plan, key, mix, number = unused(docs, "tokens", "draw", "group", "plan", "plan_source", "mix", "pass")
    identity = [F.lit(seed), F.col(doc_id), F.xxhash64(text)]
    sized = docs.withColumn(tokens, F.greatest(F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)), F.lit(1)).cast("long")
                            ).withColumn(draw, _uniform(*identity))
    # A struct, because a missing source inside it equals itself.
    of = F.struct(F.col(source).cast("string").alias("name"))
    light = saved(sized.select(of.alias("source"), F.col(tokens).alias("tokens"), F.col(draw).alias("draw")))
    sources = saved(light.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")))
    chosen = choose_mix(sources, evenness, max_repeats)

    total = F.lit(float(sources.agg(F.sum("tokens")).first()[0] or 1))
    weight = F.pow(F.col("tokens") / total, F.lit(chosen.exponent)) / F.lit(chosen.norm)
    repeats = F.greatest(F.round(weight * F.lit(chosen.tokens) / F.col("tokens"), 9), F.lit(1.0))
    budgets = sources.select(
        "source", weight.alias("weight"), repeats.alias("repeats"), F.floor(repeats).cast("int").alias("passes"),
        F.ceil(F.col("docs") / GROUP_DOCS).alias("groups"), ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"))

    # The unfinished pass stops where the budget ends: first find the group of draws, then the draw in it.
    grouped = light.join(broadcast_if_small(budgets.select("source", "groups", "rest")), "source").withColumn(
        "group", F.floor(F.col("draw") * F.col("groups")))
    sums = grouped.groupBy("source", "group").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = saved(sums.withColumn("before", before).where("before < rest and before + tokens >= rest").select("source", "group", "before"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
    ends = grouped.join(broadcast_if_small(last), ["source", "group"]).withColumn("running", running).where(
        "running <= rest").groupBy("source").agg(F.max("draw").alias("end"))
    drawn = F.coalesce("end", F.col("group") / F.col("groups"), F.lit(0.0))
    plans = budgets.join(last, "source", "left").join(ends, "source", "left").select(
        F.col("source").alias(key), F.struct("weight", "repeats", "passes", drawn.alias("drawn")).alias(plan))
    planned = sized.withColumn(group, of).join(broadcast_if_small(plans), F.col(group) == F.col(key))
    copies = F.col(f"{plan}.passes") + (F.col(draw) <= F.col(f"{plan}.drawn")).cast("int")
    repeated = planned.withColumn(number, F.explode(F.sequence(F.lit(0), copies - 1)))
    # The unfinished pass comes first, in the order that chose its documents; each full pass is shuffled anew.
    passes = F.col(f"{plan}.passes")
    partial = F.col(number) == passes
    part = F.col(f"{plan}.repeats") - passes
    inside = F.when(partial, F.col(draw) / F.greatest(F.col(f"{plan}.drawn"), F.lit(1e-12)) * part).otherwise(
        part + F.col(number) + _uniform(F.col(number), *identity))
    place = F.least(inside / F.col(f"{plan}.repeats"), F.lit(1 - 1e-12))
    blocks = max(1, math.ceil(chosen.tokens / block_tokens))
    return repeated.select(*[docs[c] for c in docs.columns], F.struct(
        F.col(tokens).alias("n_tokens"), f"{plan}.weight", f"{plan}.repeats", F.col(number).alias("pass"),
        F.floor(place * blocks).alias("block"), place.alias("place")).alias(mix))
