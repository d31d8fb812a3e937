"""Selection and ranking of scored pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions import scoring as S


def check_threshold(name: str, value: float) -> float:
    """Thresholds must be finite numbers; checked before any data is read."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise TypeError(f"{name} must be a number, got {value!r}")
    if not math.isfinite(value):
        raise ValueError(f"{name} must be finite, got {value!r}")
    return float(value)


def not_perfect() -> Column:
    return ~S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2"))


def selection_predicate(min_npmi: float, rel_min_npmi: float) -> Column:
    """Non-null score, not a perfect pair, and either threshold reached.

    The two thresholds are alternatives: a pair passes by either.
    """
    score = F.col("npmi")
    return (score.isNotNull() & not_perfect()
            & ((score >= F.lit(min_npmi)) | (F.col("rel_npmi") >= F.lit(rel_min_npmi))))


def literal_selection_predicate(min_npmi: float, rel_min_npmi: float) -> Column:
    """Selection by the floating-point score below 1, not by the counts.

    Perfect pairs whose score rounds just below 1 slip through it.
    """
    score = F.col("npmi")
    return (score.isNotNull() & (score < 1.0)
            & ((score >= F.lit(min_npmi)) | (F.col("rel_npmi") >= F.lit(rel_min_npmi))))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered from 1.

    Spark plans a row-number filter as a per-task group limit before the
    shuffle, so a large group is cut down on the map side.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def strongest_first(score: str = "npmi") -> list[Column]:
    return [F.desc(S.rounded(F.col(score))), F.col("w1").asc(), F.col("w2").asc()]


def weakest_first(score: str = "npmi") -> list[Column]:
    return [S.rounded(F.col(score)).asc(), F.col("w1").asc(), F.col("w2").asc()]


def drop_perfect_pairs(scored: DataFrame) -> DataFrame:
    """Remove pairs whose words occur only with each other (``c12 = c1 = c2``)."""
    return scored.where(not_perfect())


def above_min_npmi(scored: DataFrame, min_npmi: float) -> DataFrame:
    """The absolute threshold alone, inclusive; perfect pairs are kept."""
    return scored.where(F.col("npmi") >= F.lit(check_threshold("min_npmi", min_npmi)))


def above_rel_npmi(relative: DataFrame, rel_min_npmi: float) -> DataFrame:
    """The relative threshold alone, inclusive, on ``rel_npmi``."""
    return relative.where(
        F.col("rel_npmi") >= F.lit(check_threshold("rel_min_npmi", rel_min_npmi)))


def select_collocations(relative: DataFrame, min_npmi: float, rel_min_npmi: float,
                        literal: bool = False) -> DataFrame:
    """Scored rows with ``rel_npmi`` that pass selection (one combined filter)."""
    lo = check_threshold("min_npmi", min_npmi)
    rel = check_threshold("rel_min_npmi", rel_min_npmi)
    predicate = literal_selection_predicate(lo, rel) if literal else selection_predicate(lo, rel)
    return relative.where(predicate)


def filter_years(records: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Records with ``first <= year <= last``; a missing bound is open."""
    keep = F.lit(True)
    if first is not None:
        keep = keep & (F.col("year") >= first)
    if last is not None:
        keep = keep & (F.col("year") <= last)
    return records.where(keep)
