"""Exact top-k inner-product search by pivot-table elimination.

For every vector the distances to a few pivot vectors are computed once and stored.
By the triangle inequality, a query and a vector are at least as far apart as their
distances to any pivot differ; the largest such difference gives the best lower
bound, and with the two lengths it bounds their inner product from above. A query
takes its candidates in the order of this bound and stops at the first whose bound
is below its k-th best score so far. Nothing that could enter the result is skipped.

Queries go to the tasks in blocks of bounded size, one block after the other; the vectors
stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.llm.common import saved

PIVOTS = 16
#: Vectors among which the pivots are chosen, and from which each query gets its first threshold.
SAMPLE = 2048
#: Vectors in a stored block; queries sent to the tasks at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 8192
#: Candidates scored before the next look at the threshold.
STEP = 256

STORED = "ids binary, vectors binary, distances binary"
FOUND = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of ``sample`` that are far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector (column) to each pivot (row)."""
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots]))


class TopK:
    """The best ``k`` of the candidates that one query has met; ties go to the smaller id."""

    def __init__(self, query_id: int, query: np.ndarray, to_pivots: np.ndarray, k: int, floor: float = -math.inf):
        self.id, self.query, self.to_pivots, self.k, self.floor = query_id, query, to_pivots, k, floor
        self.square = float(query @ query)
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    @property
    def threshold(self) -> float:
        """No candidate with a lower score can enter the result."""
        return max(self.floor, self.scores[-1]) if len(self.scores) == self.k else self.floor

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        other = (ids != self.id) & (scores >= self.threshold)
        if not other.any():
            return
        ids, scores = np.append(self.ids, ids[other]), np.append(self.scores, scores[other])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]

    def search(self, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, to_pivots: np.ndarray) -> int:
        """Take in one block; the number of vectors that were scored."""
        apart = np.abs(to_pivots - self.to_pivots[:, None]).max(axis=0)
        # Rounding may make a distance too large by a few parts in 10 ** 16.
        bound = (self.square + squares - apart**2) / 2 + 1e-9 * (self.square + squares) + 1e-6
        query = self.query.astype(vectors.dtype)
        scored = 0
        open_ = np.flatnonzero(bound >= self.threshold)
        while len(open_):
            # The best bounds first; where most of a block stays open, all of it is faster than a choice of rows.
            if 2 * len(open_) > len(ids) and scored:
                self.add(ids[open_], (vectors @ query)[open_])
                return scored + len(open_)
            if len(open_) > STEP:
                open_ = open_[np.argpartition(-bound[open_], STEP)]
            self.add(ids[open_[:STEP]], vectors[open_[:STEP]] @ query)
            scored += min(STEP, len(open_))
            open_ = open_[STEP:]
            open_ = open_[bound[open_] >= self.threshold]
        return scored


def _rows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return frame["vec_id"].to_numpy(np.int64), np.array(frame["vector"].tolist(), dtype=np.float64)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 64,
) -> DataFrame:
    """For each row where ``is_query`` holds, its ``k`` highest inner products with other rows:
    ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(scale * x)``. Rows take no part if they lack an id or
    vector, have null or non-finite components, or another length than most. Rows
    that repeat id and vector count once. Scores are exact up to 2 ** 53.
    """
    x = F.transform(embedding, lambda v: F.floor(F.lit(scale) * v.cast("double")))
    real = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & real)
    length = usable.groupBy(F.size(embedding).alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usable = usable.where(F.size(embedding) == length["n"])
    rows = usable.select(F.col(vec_id).cast("long").alias("vec_id"), x.alias("vector"), is_query.alias("asks")).distinct()

    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    sample_ids, sampled = _rows(sample)
    pivots = choose_pivots(sampled)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids, block = _rows(batch.iloc[at : at + BLOCK_ROWS])
                yield pd.DataFrame({"ids": [ids.tobytes()], "vectors": [block.tobytes()], "distances": [distances(block, pivots).tobytes()]})

    stored = saved(rows.select("vec_id", "vector").mapInPandas(store, STORED))
    queries = saved(rows.where("asks").select("vec_id", "vector"))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def search(asked: pd.DataFrame) -> DataFrame:
        query_ids, query_rows = _rows(asked) if len(asked) else (np.zeros(0, np.int64), np.zeros((0, length["n"])))
        to_pivots = distances(query_rows, pivots)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tops = []
            largest = (query_rows**2).sum(axis=1).max(initial=0)
            for i, q in enumerate(query_rows):
                seen = (sampled @ q)[sample_ids != query_ids[i]]
                floor = np.partition(seen, -k)[-k] if len(seen) >= k else -math.inf
                tops.append(TopK(query_ids[i], q, to_pivots[:, i], k, floor))
            for batch in batches:
                for ids, block, table in zip(batch["ids"], batch["vectors"], batch["distances"]):
                    ids = np.frombuffer(ids, np.int64)
                    block = np.frombuffer(block).reshape(len(ids), -1)
                    table = np.frombuffer(table).reshape(-1, len(ids))
                    squares = (block**2).sum(axis=1)
                    # Whole numbers below 2 ** 24 are exact in single precision, and so are their products' sums.
                    small = largest * squares.max() < 2**48
                    block = block.astype(np.float32 if small else np.float64)
                    for top in tops:
                        top.search(ids, block, squares, table)
            for top in tops:
                yield pd.DataFrame({"query_id": top.id, "vec_id": top.ids, "score": top.scores.astype(np.int64)})

        return stored.mapInPandas(run, FOUND)

    # Each block's result is stored before the next block is read, so one block at a time is in memory.
    parts = [
        saved(search(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas())) for b in range(blocks)
    ]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
