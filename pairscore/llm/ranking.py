"""Best results per query, within one task and over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks whose best results are compared first, before those of all tasks are.
TASKS_TOGETHER = 256
#: Stands for a missing key and comes last among equal scores.
NO_KEY = np.iinfo(np.int64).max


class Best:
    """The k best whole-number scores of each query so far; ties go to the smaller key."""

    def __init__(self, queries: int, k: int, above: int = np.iinfo(np.int64).min) -> None:
        """Only scores greater than ``above`` count."""
        self.above = above
        self.scores = np.full((queries, k), above, np.int64)
        self.keys = np.full((queries, k), NO_KEY, np.int64)

    def least(self, query: int) -> int:
        """The score that a new result has to reach."""
        return int(self.scores[query, -1])

    def offer(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        k = self.scores.shape[1]
        kept = (scores >= self.scores[query, -1]) & (scores > self.above)
        if not kept.any():
            return
        scores = np.concatenate([self.scores[query], scores[kept]])
        keys = np.concatenate([self.keys[query], keys[kept]])
        # The complement orders downwards and, unlike the negative, never overflows.
        order = np.lexsort((keys, ~scores))[:k]
        self.scores[query], self.keys[query] = scores[order], keys[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, keys and scores of all results."""
        real = self.scores > self.above
        return np.nonzero(real)[0], self.keys[real], self.scores[real]


def rank_best(found: DataFrame, query: str, key: str, k: int) -> DataFrame:
    """``query, rank, key, score``: the k best rows per query, from every task's own best.

    With very many tasks a query has many candidates, so groups of tasks are
    ranked first.
    """
    order = [F.desc("score"), F.asc_nulls_last(key)]
    grouped = Window.partitionBy(query, "_tasks").orderBy(*order)
    overall = Window.partitionBy(query).orderBy(*order)
    return (found.withColumn("_tasks", F.floor(F.spark_partition_id() / TASKS_TOGETHER))
            .withColumn("rank", F.row_number().over(grouped)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= k)
            .select(query, "rank", key, "score"))
