"""Jobs that expose each stage of the five-job run and its text output.

Every job takes ``(spark, data_dir)``: the folder holding the input tables.
Stage folders and text output go to a fresh run folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import records
from pairscore.plans.run import (DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI, CollocationRun,
                                 find_collocations, run_collocations)
from pairscore.sources import text
from pairscore.sources.stages import materialize, new_run_dir, publish_version, read_newest
from pairscore.sources.tables import read_gram_lines, read_stop_words


def corpus_run(spark: SparkSession, data_dir: str, group: str = "decade",
               stop_lists: tuple[str, ...] | None = (records.DEFAULT_LIST,)) -> CollocationRun:
    """A run over the corpus tables of ``data_dir``."""
    return run_collocations(read_gram_lines(spark, data_dir), read_stop_words(spark, data_dir),
                            group, stop_lists)


def extract_collocations(spark: SparkSession, data_dir: str,
                         min_npmi: float = DEFAULT_MIN_NPMI,
                         rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
    """The whole run; stages and text lines are written under a new run folder."""
    work = new_run_dir(spark, "extract")
    return find_collocations(read_gram_lines(spark, data_dir), read_stop_words(spark, data_dir),
                             min_npmi, rel_min_npmi, output_dir=f"{work}/collocations",
                             work_dir=work)


def count_pairs_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1: pair counts plus one total row per decade, also written as text."""
    run = corpus_run(spark, data_dir)
    text.write_lines(text.count_stage_lines(run.count_stage), f"{run.work_dir}/text/counts")
    return run.count_stage


def left_information_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2: decade total, first-word count and its self-information per pair."""
    run = corpus_run(spark, data_dir)
    partial = materialize(run.left_information, f"{run.work_dir}/left_info")
    text.write_lines(text.left_info_lines(partial), f"{run.work_dir}/text/left_info")
    return partial


def npmi_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3: PMI and NPMI of every counted pair."""
    run = corpus_run(spark, data_dir)
    text.write_lines(text.score_lines(run.scored), f"{run.work_dir}/text/scored")
    return run.scored


def npmi_sum_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 4: every scored pair plus one score-sum row per decade."""
    run = corpus_run(spark, data_dir)
    stage = run.score_sum_stage
    text.write_lines(text.score_sum_stage_lines(stage), f"{run.work_dir}/text/score_sums")
    return stage


def collocation_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final output as ``decade w1 w2<TAB>npmi`` lines, also written as text."""
    run = corpus_run(spark, data_dir)
    lines = text.collocation_lines(run.collocations())
    text.write_lines(lines, f"{run.work_dir}/collocations")
    return lines


def write_pair_counts(pairs: DataFrame, path: str, group: str = "decade") -> str:
    """Write pair counts as a new version under ``path``, partitioned by ``group``.

    A rerun adds a newer version; ``read_pair_counts`` takes each group from
    the newest version that holds it, so rewritten groups replace the old
    ones and are never doubled, and no earlier file is deleted.  Rows are
    rebalanced on the group column first, so each group is written as a few
    well-sized files and a crowded group is split across tasks.
    """
    return publish_version(pairs, path, group)


def read_pair_counts(spark: SparkSession, path: str, group: str = "decade") -> DataFrame:
    """The newest committed version of every group under ``path``."""
    return read_newest(spark, path, group,
                       f"{group} INT, w1 STRING, w2 STRING, c12 BIGINT")


def write_pair_counts_by_decade(spark: SparkSession, data_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Pair counts saved as a decade-partitioned table and read back."""
    run = corpus_run(spark, data_dir)
    path = output_dir or f"{run.work_dir}/pair_counts_by_decade"
    write_pair_counts(run.pairs, path)
    return read_pair_counts(spark, path).select(F.col("decade").cast("int"), "w1", "w2", "c12")


def parse_gram_records(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed records written as a table and read back."""
    work = new_run_dir(spark, "records")
    return materialize(records.parse_records(read_gram_lines(spark, data_dir), on_error),
                       f"{work}/records")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with the reason, written to their own table."""
    work = new_run_dir(spark, "quarantine")
    return materialize(records.quarantine_lines(read_gram_lines(spark, data_dir)),
                       f"{work}/quarantine")


def kept_bigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that survive every filter, named by their words and decade."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    return records.kept_records(read_gram_lines(spark, data_dir), stops)


def normalized_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop-word list as the filters apply it."""
    return records.normalize_stop_words(read_stop_words(spark, data_dir))


def stage_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and text bytes of each relation of the run, raw lines to collocations.

    Each relation is measured as the text lines of its stage format,
    without line ends.  One small aggregate per relation, then a union.
    """
    lines = read_gram_lines(spark, data_dir)
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(lines, stops)
    run = CollocationRun(kept)

    def volume(name: str, as_lines: DataFrame) -> DataFrame:
        return as_lines.select(
            F.lit(name).alias("stage"), F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("n_bytes"))

    kept_line = F.concat_ws("\t", F.concat_ws(" ", "w1", "w2"), F.col("year").cast("string"),
                            F.col("match_count").cast("string"))
    sums = run.sums.where(F.col("npmi_sum").isNotNull())
    parts = [
        volume("input_lines", lines.select(F.col("value").alias("line"))),
        volume("kept_records", kept.select(kept_line.alias("line"))),
        volume("pairs", text.count_stage_lines(run.count_stage.where(~F.col("is_total")))),
        volume("totals", text.count_stage_lines(run.count_stage.where(F.col("is_total")))),
        volume("scored", text.score_lines(run.scored)),
        volume("score_sums", sums.select(
            text.total_line("decade", "npmi", F.col("npmi_sum").cast("string")).alias("line"))),
        volume("collocations", text.collocation_lines(run.collocations()).select("line")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
