"""Saved stage folders: reading, auditing and resuming a stopped run.

A stopped run leaves its first job's text output: committed part files plus
abandoned task attempts under ``_temporary/`` that repeat a file's start and
end in a cut-off line.  Only committed, well-formed lines are used.

The text folders of the later jobs are read back as well, so a run that stopped
after scoring need not score again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.parsing import whole_count
from pairscore.operators import scores
from pairscore.operators.select import check_threshold
from pairscore.plans.run import CollocationRun, DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI
from pairscore.sources import text
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_table

# 'decade w1 w2<TAB>count' with single spaces and one tab.
STAGE_LINE = r"\A(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^ \t]+)\z"
# The same with a pair count, a group total and the left information as value.
LEFT_INFO_LINE = r"\A(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+) ([^ \t]+)\z"

# The same with any numbers, parted by spaces, as value.
NUMBERS_LINE = r"\A(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^\t]+)\z"


def parse_stage_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields; ``ok`` marks a well-formed line."""
    value = F.col("value")
    decade = F.regexp_extract(value, STAGE_LINE, 1).try_cast("int")
    w1 = F.regexp_extract(value, STAGE_LINE, 2)
    w2 = F.regexp_extract(value, STAGE_LINE, 3)
    count = whole_count(F.regexp_extract(value, STAGE_LINE, 4))
    is_total = (w1 == "*") & (w2 == "N")
    ok = value.rlike(STAGE_LINE) & decade.isNotNull() & count.isNotNull()
    return lines.select(
        "file_path", "line_no",
        (~F.col("file_path").contains("/_temporary/")).alias("committed"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        decade.alias("decade"),
        F.when(~is_total, w1).alias("w1"), F.when(~is_total, w2).alias("w2"),
        count.alias("count"), is_total.alias("is_total"))


def read_stage(lines: DataFrame) -> DataFrame:
    """Committed, well-formed lines as ``file_path, line_no, decade, w1, w2, count, is_total``."""
    parsed = parse_stage_lines(lines).where(F.col("committed") & F.col("ok"))
    return parsed.select("file_path", "line_no", "decade", "w1", "w2", "count", "is_total")


def read_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a saved first-job folder, totals separated from pairs."""
    return read_stage(read_table(spark, data_dir, "stage_lines"))


def stage_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: committed or not, and how many of its lines are usable."""
    parsed = parse_stage_lines(read_table(spark, data_dir, "stage_lines"))
    audit = parsed.groupBy("file_path").agg(
        F.first("committed").alias("committed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("ok") & ~F.col("is_total"), 1)).alias("n_pairs"),
        F.count(F.when(F.col("ok") & F.col("is_total"), 1)).alias("n_totals"))
    return audit.withColumn("n_bad", F.col("n_lines") - F.col("n_pairs") - F.col("n_totals"))


def stage_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, whether the written totals equal the sum of written pair counts."""
    rows = read_stage_lines(spark, data_dir)
    sums = rows.groupBy("decade").agg(
        F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("count"))), F.lit(0)).cast("bigint")
        .alias("pair_sum"),
        F.coalesce(F.sum(F.when(F.col("is_total"), F.col("count"))), F.lit(0)).cast("bigint")
        .alias("total_sum"))
    return sums.withColumn("ok", F.col("pair_sum") == F.col("total_sum"))


def _saved_fields(spark: SparkSession, folder: str, pattern: str, *kinds: str) -> DataFrame:
    """``decade, w1, w2`` and the values of each well-formed line; ``NaN`` reads as NULL."""
    value = F.col("value")
    fields = [F.regexp_extract(value, pattern, i) for i in range(1, 4 + len(kinds))]
    values = [F.when(text != "NaN", text.try_cast(kind)).alias(f"value_{i}")
              for i, (text, kind) in enumerate(zip(fields[3:], kinds), 1)]
    return spark.read.text(folder).where(value.rlike(pattern)).select(
        fields[0].try_cast("int").alias("decade"), fields[1].alias("w1"), fields[2].alias("w2"),
        *values)


def read_left_information(spark: SparkSession, folder: str) -> DataFrame:
    """``decade, w1, w2, c12, n, left_info`` from the second job's text."""
    return _saved_fields(spark, folder, LEFT_INFO_LINE, "bigint", "bigint", "double").toDF(
        "decade", "w1", "w2", "c12", "n", "left_info")


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``decade, w1, w2, npmi`` from the third job's text."""
    return _saved_fields(spark, folder, STAGE_LINE, "double").withColumnRenamed("value_1", "npmi")


def read_score_sums(spark: SparkSession, folder: str) -> DataFrame:
    """``decade, w1, w2, npmi, is_total`` from the fourth job's text; totals have no words."""
    is_total = (F.col("w1") == "*") & (F.col("w2") == "npmi")
    return read_scores(spark, folder).select(
        "decade", F.when(~is_total, F.col("w1")).alias("w1"),
        F.when(~is_total, F.col("w2")).alias("w2"), "npmi", is_total.alias("is_total"))


def collocations_from_scores(scored: DataFrame, min_npmi: float = DEFAULT_MIN_NPMI,
                             rel_min_npmi: float = DEFAULT_REL_MIN_NPMI,
                             group: Sequence[str] = ("decade",)) -> DataFrame:
    """``decade, w1, w2, npmi``: the selection, from the rows of ``read_scores`` alone.

    Score text holds no counts, so perfect pairs are told by their words: neither
    has another scored pair in its place.  ``group`` names the columns within
    which scores belong together.
    """
    group = list(group)
    lo = check_threshold("min_npmi", min_npmi)
    rel = check_threshold("rel_min_npmi", rel_min_npmi)
    counted = scored.where(F.col("npmi").isNotNull())
    only_second = (counted.groupBy(*group, "w1")
                   .agg(F.count(F.lit(1)).alias("pairs"), F.max("w2").alias("w2"))
                   .where("pairs = 1").drop("pairs"))
    only_first = (counted.groupBy(*group, "w2")
                  .agg(F.count(F.lit(1)).alias("pairs"), F.max("w1").alias("w1"))
                  .where("pairs = 1").drop("pairs"))
    keys = [*group, "w1", "w2"]
    perfect = only_second.join(only_first, keys)
    relative = scores.with_relative(counted, scores.npmi_sums(counted, group), group)
    return (relative.where((F.col("npmi") >= lo) | (F.col("rel_npmi") >= rel))
            .join(perfect, keys, "left_anti").select(*keys, "npmi"))


def resume_run(lines: DataFrame, work_dir: str | None = None) -> CollocationRun:
    """A run whose first job is rebuilt from saved pair lines, not from the corpus."""
    pairs = (read_stage(lines).where(~F.col("is_total"))
             .select("decade", "w1", "w2", F.col("count").alias("match_count")))
    return CollocationRun(pairs, "decade", work_dir)


def resume_from_stage_lines(spark: SparkSession, data_dir: str,
                            min_npmi: float = DEFAULT_MIN_NPMI,
                            rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
    """Finish a stopped run from its saved first-job output.

    Writes the missing stage folders (counts, scores, sums) and the
    collocations as text lines under a new run folder.
    """
    run = resume_run(read_table(spark, data_dir, "stage_lines"), new_run_dir(spark, "resume"))
    result = run.collocations(min_npmi, rel_min_npmi)
    run.write_text_stages()
    text.write_lines(text.collocation_lines(result), f"{run.work_dir}/collocations")
    return result


def saved_pairs(lines: DataFrame) -> DataFrame:
    """``run_folder, decade, w1, w2, numbers``: the pairs that stopped runs had saved.

    Abandoned attempts, sums and lines of another shape are left out.  Of a
    pair's repeated lines in a run the first one counts, by file and line number.
    """
    value = F.col("value")
    field = [F.regexp_extract(value, NUMBERS_LINE, i) for i in range(1, 5)]
    return (lines.where(value.rlike(NUMBERS_LINE) & ~F.col("file_path").contains("/_temporary/"))
            .select("run_folder", field[0].try_cast("int").alias("decade"), field[1].alias("w1"),
                    field[2].alias("w2"), F.struct("file_path", "line_no").alias("place"),
                    F.transform(F.split(field[3], " "), lambda text: text.try_cast("double"))
                    .alias("numbers"))
            .where("decade IS NOT NULL AND w1 != '*'")
            .groupBy("run_folder", "decade", "w1", "w2")
            .agg(F.min_by("numbers", "place").alias("numbers")))


def saved_scores(pairs: DataFrame, work_dir: str) -> DataFrame:
    """``run_folder, decade, w1, w2, npmi`` from ``saved_pairs``; unscored pairs are left out.

    Later jobs saved the score itself.  The second saved a pair's count, its
    decade's total and the first word's information; only the second words'
    counts are missing there and are summed anew.
    """
    keys = ["run_folder", "decade", "w1", "w2"]
    number = [F.get("numbers", i) for i in range(3)]
    counted = pairs.where(F.size("numbers") == 3).select(
        *keys, number[0].alias("c12"), number[1].alias("n"), number[2].alias("left_info"))
    # Written first, so that the join can split a very common word.
    seconds = materialize(counted.groupBy("run_folder", "decade", "w2").agg(F.sum("c12").alias("c2")),
                          f"{work_dir}/second-words")
    npmi = F.try_divide(F.log("c12") - F.log("c2") + F.col("left_info"),
                        -F.log(F.try_divide("c12", "n")))
    scored = counted.join(seconds, ["run_folder", "decade", "w2"]).where("c12 > 0 AND n > 0").select(
        *keys, npmi.alias("npmi"))
    ready = pairs.where(F.size("numbers") == 1).select(*keys, number[0].alias("npmi"))
    return scored.unionByName(ready).where(F.abs("npmi") < float("inf"))


def resume_saved_runs(lines: DataFrame, work_dir: str, min_npmi: float = DEFAULT_MIN_NPMI,
                      rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
    """``run_folder, decade, w1, w2, npmi``: the collocations of every stopped run.

    They are also written as text lines, in a folder per run.
    """
    pairs = materialize(saved_pairs(lines), f"{work_dir}/pairs")
    scored = materialize(saved_scores(pairs, work_dir), f"{work_dir}/scored")
    found = materialize(collocations_from_scores(scored, min_npmi, rel_min_npmi,
                                                 ("run_folder", "decade")), f"{work_dir}/selected")
    line = text.pair_line("decade", F.col("npmi").cast("string")).alias("line")
    (found.select("run_folder", line).hint("rebalance", "run_folder")
     .write.partitionBy("run_folder").text(f"{work_dir}/collocations"))
    return found


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish all runs that stopped after their second, third or fourth job."""
    return resume_saved_runs(read_table(spark, data_dir, "run_folders"), new_run_dir(spark, "resumed"))
