"""Text forms of the run's relations, one line per row, as stage folders hold them.

``decade w1 w2<TAB>value`` for a pair and ``decade * N<TAB>total`` or
``decade * npmi<TAB>sum`` for a group's total row.  Counts are written as
integers; readers also accept the floating-point form ``8.0`` or
``4.0880948E7``.  Scores are printed with Spark's double-to-text cast, which
reads back to the same double; an undefined score is written ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("NaN"))


def key_text(group: str, first: Column, second: Column) -> Column:
    return F.concat_ws(" ", F.col(group).cast("string"), first, second)


def pair_line(group: str, value: Column) -> Column:
    return F.concat(key_text(group, F.col("w1"), F.col("w2")), F.lit("\t"), value)


def total_line(group: str, label: str, value: Column) -> Column:
    return F.concat(key_text(group, F.lit("*"), F.lit(label)), F.lit("\t"), value)


def count_stage_lines(stage: DataFrame, group: str = "decade") -> DataFrame:
    """``line`` per row of the pair-count stage (details and totals)."""
    count = F.col("c12").cast("string")
    line = F.when(F.col("is_total"), total_line(group, "N", count)).otherwise(pair_line(group, count))
    return stage.select(line.alias("line"))


def left_info_lines(partial: DataFrame, group: str = "decade") -> DataFrame:
    value = F.concat_ws(" ", F.col("c12").cast("string"), F.col("n").cast("string"),
                        number_text(F.col("left_info")))
    return partial.select(pair_line(group, value).alias("line"))


def score_lines(scored: DataFrame, group: str = "decade") -> DataFrame:
    return scored.select(pair_line(group, number_text(F.col("npmi"))).alias("line"))


def score_sum_stage_lines(stage: DataFrame, group: str = "decade") -> DataFrame:
    value = number_text(F.col("npmi"))
    line = F.when(F.col("is_total"), total_line(group, "npmi", value)).otherwise(pair_line(group, value))
    return stage.select(line.alias("line"))


def collocation_lines(collocations: DataFrame, group: str = "decade") -> DataFrame:
    """``group, w1, w2, line`` with ``line = 'decade w1 w2<TAB>npmi'``."""
    return collocations.select(group, "w1", "w2",
                               pair_line(group, F.col("npmi").cast("string")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` table as a text folder (one file per task)."""
    lines.select("line").write.mode("errorifexists").text(path)
