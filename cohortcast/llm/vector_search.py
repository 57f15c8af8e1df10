"""Exact search for the vectors with the largest inner product.

Vectors are held by dimension. Scores grow by a block of dimensions at a time;
what the other dimensions can still add is at most the product of the two
remaining lengths. Vectors that cannot reach the k-th best score of any query
any more are left out of the next blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Queries sent to every task at once; more are searched in further passes.
QUERIES_AT_ONCE = 50_000
QUERY_ROWS = 128
DIMENSIONS_AT_ONCE = 16


class _Queries:
    """Queries of one dimension and the best vectors that they have met."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Compare all queries with vectors given as columns."""
        for first in range(0, len(self.ids), QUERY_ROWS):
            self._meet(slice(first, first + QUERY_ROWS), ids, columns)

    def _meet(self, rows: slice, ids: np.ndarray, columns: np.ndarray) -> None:
        queries, least = self.vectors[rows], self.least[rows, None]
        scores = np.zeros((len(queries), len(ids)))
        for start in range(0, len(columns), DIMENSIONS_AT_ONCE):
            end = start + DIMENSIONS_AT_ONCE
            scores += queries[:, start:end] @ columns[start:end]
            if end < len(columns) and np.isfinite(least).all():
                rest = np.outer(np.linalg.norm(queries[:, end:], axis=1), np.linalg.norm(columns[end:], axis=0))
                # A little more than the bound, for rounding.
                alive = (scores + rest * (1 + 1e-9) + 1e-6 >= least).any(0)
                if alive.mean() < 0.7:
                    ids, columns, scores = ids[alive], columns[:, alive], scores[:, alive]
        if len(ids) > self.k + 1:
            # One more than k, as the query itself may be among them.
            least = np.maximum(least, np.partition(scores, len(ids) - self.k - 1, axis=1)[:, [len(ids) - self.k - 1]])
        for row, query in enumerate(range(*rows.indices(len(self.ids)))):
            near = np.flatnonzero(scores[row] >= least[row])
            near = near[ids[near] != self.ids[query]]
            if len(near):
                known, known_scores = self.best[query]
                found = np.concatenate((known, ids[near]))
                reached = np.concatenate((known_scores, scores[row, near]))
                order = np.lexsort((found, -reached))[:self.k]
                self.best[query] = found[order], reached[order]
                if len(order) == self.k:
                    self.least[query] = reached[order[-1]]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x); rows with a missing or infinite one are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself left out.

    Both tables have (vec_id long, vector array<double>) of whole numbers, whose
    products must stay below 2^53. Vectors of different length don't meet.
    Ties go to the smaller vec_id. Returns (query_id, rank, vec_id, score).
    """
    spark = vectors.sparkSession
    passes = queries.count() // QUERIES_AT_ONCE + 1
    found = None
    for number in range(passes):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toPandas()
        part = _search(vectors, spark.sparkContext.broadcast(some), k)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, queries, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = queries.value["vector"].map(len)
        by_size = {size: _Queries(rows["vec_id"].to_numpy(), np.stack(rows["vector"]), k)
                   for size, rows in queries.value.groupby(sizes)}
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            for size, own in by_size.items():
                fitting = pa.array(lengths == size)
                rows = lists.filter(fitting)
                if len(rows):
                    own.meet(ids[lengths == size], np.ascontiguousarray(rows.flatten().to_numpy().reshape(len(rows), size).T))
        for own in by_size.values():
            counts = [len(ids) for ids, _ in own.best]
            yield pa.record_batch({
                "query_id": pa.array(np.repeat(own.ids, counts)),
                "vec_id": pa.array(np.concatenate([ids for ids, _ in own.best])),
                "score": pa.array(np.concatenate([scores for _, scores in own.best]).astype(np.int64))})

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors_of(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings in `folder`, in steps of 1/64, for every twentieth vec_id."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64)
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
