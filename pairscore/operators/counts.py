"""Pair counts, group totals and word marginals.

All are sums.  Spark aggregates partially on the map side before the
shuffle, so a hot first word or a crowded decade is pre-summed per task and
never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts_with_totals(kept: DataFrame, group: str = "decade") -> DataFrame:
    """Detail rows per ``(group, w1, w2)`` plus one total row per group.

    ``group, w1, w2, c12, is_total``: a total row has NULL words and ``c12``
    equal to ``n``, the sum of the group's pair counts.  One shuffle through
    grouping sets, with both levels pre-aggregated per task.
    """
    agg = (kept.groupingSets([[group, "w1", "w2"], [group]], group, "w1", "w2")
           .agg(F.sum("match_count").alias("c12"), F.grouping_id().alias("_gid")))
    return agg.select(group, "w1", "w2", "c12", (F.col("_gid") != 0).alias("is_total"))


def pair_counts(kept: DataFrame, group: str = "decade") -> DataFrame:
    """``group, w1, w2, c12``: match counts summed over years and repeated lines."""
    return kept.groupBy(group, "w1", "w2").agg(F.sum("match_count").alias("c12"))


def group_totals(pairs: DataFrame, group: str = "decade") -> DataFrame:
    """``group, n``: the occurrences that survive the filters in each group."""
    return pairs.groupBy(group).agg(F.sum("c12").alias("n"))


def left_marginals(pairs: DataFrame, group: str = "decade") -> DataFrame:
    """``group, w1, c1``: a word's count in first position."""
    return pairs.groupBy(group, "w1").agg(F.sum("c12").alias("c1"))


def right_marginals(pairs: DataFrame, group: str = "decade") -> DataFrame:
    """``group, w2, c2``: a word's count in second position."""
    return pairs.groupBy(group, "w2").agg(F.sum("c12").alias("c2"))


def word_position_counts(kept: DataFrame, group: str = "decade") -> DataFrame:
    """``group, word, c_first, c_second`` for every word of a kept record.

    Each record contributes its count once as a first word and once as a
    second word; one aggregation over the two positions gives both columns.
    """
    sides = kept.select(
        group,
        F.inline(F.array(
            F.struct(F.col("w1").alias("word"), F.col("match_count").alias("c_first"),
                     F.lit(0).cast("bigint").alias("c_second")),
            F.struct(F.col("w2").alias("word"), F.lit(0).cast("bigint").alias("c_first"),
                     F.col("match_count").alias("c_second")))))
    return sides.groupBy(group, "word").agg(F.sum("c_first").alias("c_first"),
                                            F.sum("c_second").alias("c_second"))
