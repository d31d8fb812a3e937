"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors keeps one list per dimension, sorted by value.  A query
walks all lists from the end that favours it and scores every vector that it
meets.  What it has not met cannot beat the sum of the values where the lists
stand now; once that bound is below its k-th best score, the search stops.  The
scores found in earlier blocks count too, so later blocks often stop at once.

Vectors are compared as whole numbers, so equal scores are equal exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.ranking import Best, rank_best
from pairscore.sources.stages import materialize, new_run_dir

#: Vectors per block, and queries that are searched together.
BLOCK = 4096
QUERY_BLOCK = 4096
#: Lists are walked in steps that grow from this many vectors.
FIRST_STEP = 64
#: Whole numbers up to here are exact as floating-point numbers, and as 64-bit ones.
EXACT = 2.0 ** 53
LONGEST = 2.0 ** 63


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key, vector`` with every component x as floor(scale * x); unusable rows are left out.

    Components beyond 64 bits count as the largest 64-bit number of their sign.
    """
    return df.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).alias("key"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        .alias("vector"))


class SortedLists:
    """A block of vectors with its per-dimension lists."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        self.keys, self.vectors, self.floats = keys, vectors, vectors.astype(float)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.floats, self.order, axis=0)
        self.greatest = np.abs(self.floats).max(initial=0)

    def products(self, at: np.ndarray, wanted: np.ndarray, limit: float) -> np.ndarray:
        """Exact inner products, none of which exceeds ``limit``; those beyond 64 bits are cut off."""
        if limit < EXACT:
            return (self.floats[at] @ wanted.astype(float)).astype(np.int64)
        if limit < LONGEST:
            return self.vectors[at] @ wanted
        longest = np.iinfo(np.int64)
        exact = self.vectors[at].astype(object) @ wanted.astype(object)
        return np.array([min(max(score, longest.min + 1), longest.max) for score in exact], np.int64)

    def search(self, query: int, own: int, wanted: np.ndarray, best: Best) -> None:
        """Offer ``best`` every vector that may belong to the query's result."""
        n = len(self.keys)
        rising, falling = np.flatnonzero(wanted < 0), np.flatnonzero(wanted > 0)
        weight = wanted.astype(float)
        limit = self.greatest * np.abs(weight).sum()
        # Bounds are rounded where whole numbers are not exact as floating-point numbers.
        error = 0.0 if limit < EXACT else limit * len(wanted) / EXACT
        met = np.zeros(n, bool)
        depth, step = 0, FIRST_STEP
        while depth < n:
            # The best that a vector not met so far can reach.
            bound = (self.values[depth, rising] @ weight[rising]
                     + self.values[n - 1 - depth, falling] @ weight[falling])
            if bound + error < best.least(query):
                return
            upto = min(depth + step, n)
            new = np.zeros(n, bool)
            new[self.order[depth:upto, rising]] = True
            new[self.order[n - upto:n - depth, falling]] = True
            if upto == n:
                new[:] = True
            new &= ~met
            met |= new
            at = np.flatnonzero(new & (self.keys != own))
            best.offer(query, self.products(at, wanted, limit), self.keys[at])
            depth, step = upto, 2 * step


def search_block(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """``query_id, vec_id, score``: the k best of each task for a bounded set of queries."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                keys, lengths = part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy()
                flat = part.column(1).flatten().to_numpy()
                for length in np.unique(lengths):
                    same = lengths == length
                    lists = SortedLists(keys[same], flat[np.repeat(same, lengths)].reshape(-1, length)
                                        if length else np.zeros((same.sum(), 0), np.int64))
                    for i, (own, wanted) in enumerate(queries):
                        if len(wanted) == length:
                            lists.search(i, own, wanted, best)
        query, keys, scores = best.found()
        yield pa.record_batch({
            "query_id": pa.array([queries[i][0] for i in query], pa.int64()),
            "vec_id": pa.array(keys), "score": pa.array(scores)})

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id",
                 vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest inner products.

    A query is compared with all vectors of its length but those with its own
    key.  Vectors that are missing or hold missing or non-finite components take
    no part.  ``QUERY_BLOCK`` queries at a time are held by the driver and searched
    for in one pass over all vectors; every task returns at most k rows per query.
    Scores are exact; those beyond 64 bits count as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "topk")
    everything = whole_vectors(vectors, key, vector, scale)
    asked = materialize(whole_vectors(queries, key, vector, scale), f"{run_dir}/queries")
    rows = asked.repartition(1 + asked.count() // QUERY_BLOCK).toLocalIterator()
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    number = 0
    while some := [(row.key, np.array(row.vector, np.int64)) for row in islice(rows, QUERY_BLOCK)]:
        part = materialize(search_block(everything, some, k), f"{run_dir}/found-{number}")
        found, number = found.unionAll(part) if number else part, number + 1
    return rank_best(found, "query_id", "vec_id", k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
