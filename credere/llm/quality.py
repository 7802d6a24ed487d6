"""Document quality by weak supervision.

Heuristic rules look at a text and vote "low", vote "high" or abstain. How far
each rule can be trusted is not set by hand: expectation-maximisation over the
vote patterns of the whole corpus estimates, for low and for high documents,
how often each rule votes which way, and each pattern gets the posterior
probability that its documents are of high quality.

Spark counts the patterns; there are at most ``3 ** len(RULES)`` of them at any
corpus size, so the estimation runs on a small table and its result is
broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.common import unused

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
#: Documents with fewer words are never kept.
MIN_WORDS = 20
#: Largest share (percent) of words in repeated windows that a kept document may have.
MAX_REPEAT_PERCENT = 30

LOW, HIGH = 1, 2
SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_stutters long, n_exclaims long, n_stops long, n_upper long, n_lower long"
)

_MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def repeated_window_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs at least twice in the text."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    keys = np.zeros(n, np.uint64)
    for j in range(window):
        keys += hashes[j : j + n] * _MIX[j]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:n] += starts
    edges[window : window + n] -= starts
    return int((np.cumsum(edges)[:-1] > 0).sum())


def signals_of(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``SIGNALS``; a missing text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        int(sum(codes[ord(c)] for c in SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(hashes),
        len(lines),
        int((hashes[1:] == hashes[:-1]).sum()),
        int(codes[ord("!")]),
        int(codes[ord(".")] + codes[ord(",")]),
        int(codes[65:91].sum()),
        int(codes[97:123].sum()),
    )


def _measure(texts: pd.Series) -> pd.DataFrame:
    names = [x.split()[0] for x in SIGNALS.split(", ")]
    return pd.DataFrame([signals_of(x) for x in texts], columns=names, dtype="int64")


def _rules(s: str) -> list:
    """The votes, as columns over the signals struct ``s``."""
    get = lambda name: F.col(f"{s}.{name}")
    per_word = lambda name: get(name) / F.greatest(get("n_words"), F.lit(1))
    capitals = get("n_upper") / F.greatest(get("n_upper") + get("n_lower"), F.lit(1))
    length = per_word("word_chars")
    low = lambda test: F.when(test, LOW).otherwise(0)
    high = lambda test: F.when(test, HIGH).otherwise(0)
    return [
        low(per_word("n_symbols") > 0.2),
        low(capitals > 0.5),
        low(per_word("n_stutters") > 0.2),
        low(per_word("n_repeat_words") > 0.3),
        low(get("n_dup_lines") > 0.5 * get("n_lines")),
        low(per_word("n_exclaims") > 0.2),
        low((length < 2) | (length > 20)),
        high((capitals > 0) & (capitals < 0.25) & (per_word("n_symbols") < 0.05)),
        high(per_word("n_stops").between(0.02, 0.5) & (per_word("n_exclaims") < 0.05)),
        high((per_word("n_stutters") < 0.05) & (per_word("n_repeat_words") < 0.1)),
    ]


def fit_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of high quality for each vote pattern.

    ``patterns`` has a row per pattern and a column per rule, with votes 0
    (abstain), 1 (low) and 2 (high). The start is the majority of each pattern's
    votes, where one low vote outweighs the high ones. Each estimated vote
    frequency includes the frequency of a priori honest rules, worth one percent
    of the documents, so a rule that never votes keeps a defined value.
    """
    if not len(patterns):
        return np.zeros(0)
    one_hot = np.stack([patterns == v for v in (0, LOW, HIGH)], axis=2).astype(float)
    high = np.where((patterns == LOW).any(axis=1), 0.05, 0.95)
    honest = np.array([[0.6, 0.35, 0.05], [0.6, 0.02, 0.38]])
    extra = max(1.0, 0.01 * counts.sum())
    for _ in range(rounds):
        logs = np.zeros((len(patterns), 2))
        for k, member in enumerate((1 - high, high)):
            mass = counts * member
            share = (np.einsum("p,prv->rv", mass, one_hot) + extra * honest[k]) / (mass.sum() + extra)
            logs[:, k] = np.einsum("prv,rv->p", one_hot, np.log(share)) + np.log((mass.sum() + extra) / (counts.sum() + 2 * extra))
        high = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
    return high


def with_quality(docs: DataFrame, text: str = "text", keep_above: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``quality`` (named anew if taken): the signals, ``base_failed``,
    ``votes`` (the pattern), ``probability`` of high quality, and ``kept``.

    A missing or empty text has no words, so it fails the base test and is not
    kept. Equal texts get equal verdicts. The corpus is read twice: once to count
    the vote patterns, once to judge.
    """
    s, code, prob, quality = unused(docs, "signals", "votes", "probability", "quality")
    votes = _rules(s)
    measured = docs.withColumn(s, F.pandas_udf(_measure, SIGNALS)(F.col(text))).withColumn(
        code, sum((v * 3**i for i, v in enumerate(votes)), F.lit(0)).cast("int")
    )
    seen = measured.groupBy(code).count().collect()
    codes = np.array([r[0] for r in seen], dtype=np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(votes)) % 3
    posterior = fit_posteriors(patterns, np.array([r[1] for r in seen], dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(int(c), float(p)) for c, p in zip(codes, posterior)], f"`{code}` int, `{prob}` double"
    )
    n = F.col(f"{s}.n_words")
    failed = (n < MIN_WORDS) | (100 * F.col(f"{s}.n_repeat_words") > MAX_REPEAT_PERCENT * n)
    judged = measured.join(F.broadcast(table), code, "left")
    verdict = F.struct(
        f"{s}.*", failed.alias("base_failed"), F.col(code).alias("votes"), F.col(prob).alias("probability"),
        (~failed & (F.col(prob) >= keep_above)).alias("kept"),
    )
    return judged.select(*[docs[c] for c in docs.columns], verdict.alias(quality))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they came."""
    judged = with_quality(docs, text)
    return judged.where(F.col(f"{judged.columns[-1]}.kept")).drop(judged.columns[-1])
