"""How large the credit loss of a whole portfolio can get.

The loss is a sum of independent defaults, whose distribution has no simple
form when a few balances are large. It is drawn instead, in many scenarios at
once: each account adds its loss to the scenarios in which it defaults. Which
these are follows from the account's id and the seed alone. So accounts can be
worked on anywhere and in any order, and the sums, in whole units, are exact.
An account does work only for its defaults, not for every scenario.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.operators.risk import latest_banded_application, pd_for_tier
from credere.sources.policy import DEFAULT_LGD

#: With so many scenarios, the share of scenarios below a level's loss is within a fifth of
#: what lies above the level in 95 of 100 cases even at 99 percent.
SCENARIOS = 10_000
LEVELS = ("0.90", "0.95", "0.99")
#: Accounts drawn together.
BLOCK_ROWS = 2000
LOSS = "decimal(24,4)"


def uniform(keys: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """A number above 0 and up to 1 for each key and draw, by mixing their bits."""
    x = keys.astype(np.uint64)[:, None] + (draw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


def add_defaults(total: np.ndarray, keys: np.ndarray, rate: float, losses: np.ndarray) -> None:
    """Add each loss to the scenarios in which it occurs, with probability ``rate`` in each.

    The number of scenarios from one default to the next follows a geometric
    distribution, so scenarios without a default cost nothing.
    """
    scenarios = len(total)
    if rate >= 1:
        total += losses.sum()
        return
    expected = scenarios * rate
    width = int(expected + 4 * expected**0.5) + 8
    at, first = np.full(len(keys), -1.0), 0
    while len(keys):
        gaps = np.floor(np.log(uniform(keys, np.arange(first, first + width))) / np.log1p(-rate)) + 1
        places = at[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(places < scenarios)
        np.add.at(total, places[row, column].astype(np.int64), losses[row])
        at, first = places[:, -1], first + width
        going = at < scenarios
        keys, losses, at = keys[going], losses[going], at[going]


def portfolio_loss_distribution(
    accounts: DataFrame, applications: DataFrame, bands: DataFrame, lgd: str = DEFAULT_LGD,
    pd_by_tier: dict[str, str] | None = None, seed: int = 42, scenarios: int = SCENARIOS, levels: tuple[str, ...] = LEVELS,
) -> DataFrame:
    """``level, loss, expected_loss``: the loss that is not exceeded with each probability, and the mean loss.

    An account counts with its balance and the default rate of its applicant's
    last banded application. It defaults independently of others and then loses
    balance x ``lgd`` (two decimals). Accounts without balance or rate are left
    out. Rows that share an account id default together.
    """
    tiers = latest_banded_application(applications, bands).select("applicant_id", pd_for_tier(F.col("risk_tier"), pd_by_tier).alias("pd"))
    exposed = accounts.where(F.col("current_balance").isNotNull()).join(tiers.where(F.col("pd") > 0), "applicant_id")
    loss = F.col("current_balance") * F.lit(Decimal(lgd)).cast("decimal(3,2)")
    drawn = exposed.select(F.xxhash64(F.lit(seed), "account_id").alias("key"), F.col("pd").cast("double").alias("rate"), (loss * 10000).cast("long").alias("units"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(scenarios, np.int64)
        for batch in batches:
            keys, rates, units = (c.to_numpy() for c in batch.columns)
            for rate in np.unique(rates):
                alike = np.flatnonzero(rates == rate)
                for some in np.split(alike, range(BLOCK_ROWS, len(alike), BLOCK_ROWS)):
                    add_defaults(total, keys[some], float(rate), units[some])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(scenarios)), pa.array(total)], ["scenario", "units"])

    sums = drawn.mapInArrow(draw, "scenario long, units long").groupBy("scenario").agg(
        (F.sum(F.col("units").cast("decimal(28,0)")) * Decimal("0.0001")).cast(LOSS).alias("loss"))
    loss_at = [F.expr(f"percentile_disc({x}) WITHIN GROUP (ORDER BY loss)").alias(f"at_{i}") for i, x in enumerate(levels)]
    at_levels = sums.agg(*loss_at).select(F.inline(F.array(*[
        F.struct(F.lit(Decimal(x)).cast("decimal(3,2)").alias("level"), F.col(f"at_{i}").cast(LOSS).alias("loss")) for i, x in enumerate(levels)
    ])))
    mean = exposed.agg(F.round(F.coalesce(F.sum(loss * F.col("pd")), F.lit(0)), 2).cast("decimal(24,2)").alias("expected_loss"))
    # One row on either side for each level.
    return at_levels.join(F.broadcast(mean)).select(
        "level", F.coalesce("loss", F.lit(0).cast(LOSS)).alias("loss"), "expected_loss")
