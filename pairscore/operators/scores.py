"""Scoring: marginals joined back onto pairs, NPMI, score sums.

Marginals are aggregated first and joined on (group, word).  Adaptive
execution can split a very common word across tasks, but only where both
sides of the join are plain shuffles; a run therefore writes its marginals as
stages and passes them in.  Per-group tables, one row per group,
are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions import scoring as S
from pairscore.operators.counts import left_marginals, right_marginals
from pairscore.operators.joins import join_small, join_unique


def with_left_information(pairs: DataFrame, totals: DataFrame, group: str = "decade",
                          totals_small: bool | None = None,
                          lefts: DataFrame | None = None) -> DataFrame:
    """``group, w1, w2, c12, n, c1, left_info``: the second job's relation."""
    lefts = left_marginals(pairs, group) if lefts is None else lefts
    joined = join_small(pairs, totals, group, known_small=totals_small).join(lefts, [group, "w1"])
    return joined.select(group, "w1", "w2", "c12", "n", "c1",
                         S.left_info(F.col("n"), F.col("c1")).alias("left_info"))


def with_marginals(pairs: DataFrame, totals: DataFrame, group: str = "decade",
                   totals_small: bool | None = None, lefts: DataFrame | None = None,
                   rights: DataFrame | None = None) -> DataFrame:
    """``group, w1, w2, c12, c1, c2, n``: all counts that a pair's scores depend on."""
    # The first join sorts the pairs by their first word, so they shuffle well for the second.
    joined = pairs.join(left_marginals(pairs, group) if lefts is None else lefts, [group, "w1"])
    joined = (joined.join(right_marginals(pairs, group), [group, "w2"]) if rights is None
              else join_unique(joined, rights, [group, "w2"]))
    # The totals come last: the joins before may shuffle the pairs, and need not carry them.
    joined = join_small(joined, totals, group, known_small=totals_small)
    return joined.select(group, "w1", "w2", "c12", "c1", "c2", "n")


def with_scores(counted: DataFrame) -> DataFrame:
    """Adds ``pmi`` and ``npmi`` to pairs with all their counts.

    No pair is dropped: perfect pairs score 1, negative scores stay, and
    undefined scores are NULL.
    """
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    return counted.select("*", S.pmi(c12, c1, c2, n).alias("pmi"), S.npmi(c12, c1, c2, n).alias("npmi"))


def score_pairs(pairs: DataFrame, totals: DataFrame, group: str = "decade",
                totals_small: bool | None = None, lefts: DataFrame | None = None,
                rights: DataFrame | None = None) -> DataFrame:
    """``group, w1, w2, c12, c1, c2, n, pmi, npmi`` for every counted pair."""
    return with_scores(with_marginals(pairs, totals, group, totals_small, lefts, rights))


def npmi_sums(scored: DataFrame, group: str = "decade") -> DataFrame:
    """``group, npmi_sum``: unweighted sum of the non-null scores of each group.

    Perfect pairs and negative scores count.  Groups whose scores are all
    NULL get a NULL sum.
    """
    return scored.groupBy(group).agg(F.sum("npmi").alias("npmi_sum"))


def with_relative(scored: DataFrame, sums: DataFrame, group: str = "decade",
                  sums_small: bool | None = None) -> DataFrame:
    """Adds ``npmi_sum`` and ``rel_npmi = npmi / npmi_sum`` (NULL for a zero sum)."""
    joined = join_small(scored, sums, group, known_small=sums_small)
    return joined.withColumn("rel_npmi", S.relative(F.col("npmi"), F.col("npmi_sum")))


def with_score_sum_rows(scored: DataFrame, sums: DataFrame, group: str = "decade") -> DataFrame:
    """The fourth job's relation: every scored pair plus one sum row per group."""
    details = scored.select(group, "w1", "w2", "npmi", F.lit(False).alias("is_total"))
    totals = sums.select(group, F.lit(None).cast("string").alias("w1"),
                         F.lit(None).cast("string").alias("w2"),
                         F.col("npmi_sum").alias("npmi"), F.lit(True).alias("is_total"))
    return details.unionByName(totals)
