"""Late corrections: merging the update feed and refreshing affected decades.

An update restates or adds one ``(ngram, year)`` record; the latest
restatement (greatest ``arrived_at``, then ``update_id``) replaces the base
count.  Decades are independent, so only the decades an update touches
need rescoring; results of other decades are left as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import records
from pairscore.operators.joins import maybe_broadcast
from pairscore.plans.run import CollocationRun, DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI
from pairscore.sources.stages import (materialize, new_run_dir, new_version, publish_version,
                                      read_newest)
from pairscore.sources.tables import read_gram_lines, read_stop_words, read_table

LATE_AFTER_MICROS = 72 * 3600 * 1_000_000


def parsed_updates(updates: DataFrame) -> DataFrame:
    """Distinct updates whose line parses: ``update_id, scanned_at, arrived_at, ngram, year, match_count``."""
    once = updates.dropDuplicates(["update_id"]).withColumnRenamed("update_id", "rec_key")
    return (records.parse_records(once, carry=["scanned_at", "arrived_at"])
            .withColumnRenamed("rec_key", "update_id"))


def is_late(scanned: str = "scanned_at", arrived: str = "arrived_at") -> F.Column:
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(scanned))) > LATE_AFTER_MICROS


def latest_updates(parsed: DataFrame) -> DataFrame:
    """``ngram, year, match_count``: the latest restatement of each key.

    ``parsed`` holds parsed updates (see ``parsed_updates``); a redelivered
    copy ties with itself and changes nothing.
    """
    return parsed.groupBy("ngram", "year").agg(
        F.max_by("match_count", F.struct("arrived_at", "update_id")).alias("match_count"))


def merge_records(base_records: DataFrame, parsed: DataFrame) -> DataFrame:
    """``ngram, year, match_count, source``: parsed updates applied to the records.

    Base rows of a key are summed (repeated lines add); a key with an update
    takes the latest update's count instead.  Both sides meet in one shuffle by
    ngram: its records mostly lie together and stay so, which packs well, and
    later counts find all years of a pair in one task.
    """
    base = base_records.select("ngram", "year", F.col("match_count").alias("_base"),
                               F.lit(None).cast("bigint").alias("_upd"))
    latest = latest_updates(parsed).select("ngram", "year", F.lit(None).cast("bigint").alias("_base"),
                                           F.col("match_count").alias("_upd"))
    # Each key has at most one latest update.
    merged = base.unionByName(latest).repartition("ngram").groupBy("ngram", "year").agg(
        F.sum("_base").alias("_base"), F.max("_upd").alias("_upd"))
    return merged.select(
        "ngram", "year",
        F.coalesce("_upd", "_base").alias("match_count"),
        F.when(F.col("_upd").isNotNull(), "update").otherwise("base").alias("source"))


def merge_updates_into_records(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The merged records table, written as a new version and read back.

    Each run writes a new ``version=<id>`` folder under ``output_dir``; a
    rerun with the same updates writes the same rows again, and earlier
    versions are left in place.
    """
    base = records.parse_records(read_gram_lines(spark, data_dir))
    merged = merge_records(base, parsed_updates(read_table(spark, data_dir, "gram_updates")))
    path = new_version(output_dir or f"{new_run_dir(spark, 'merge')}/records")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def update_touched_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: restated keys, new keys and late updates in the feed."""
    upd = parsed_updates(read_table(spark, data_dir, "gram_updates")).withColumn(
        "decade", (F.col("year") - F.col("year") % 10).cast("int"))
    base_keys = (records.parse_records(read_gram_lines(spark, data_dir))
                 .select("ngram", "year").distinct().withColumn("_exists", F.lit(True)))
    keys = upd.select("decade", "ngram", "year").distinct().join(
        base_keys, ["ngram", "year"], "left")
    key_counts = keys.groupBy("decade").agg(
        F.count(F.when(F.col("_exists"), 1)).alias("n_restated"),
        F.count(F.when(F.col("_exists").isNull(), 1)).alias("n_new"))
    late = upd.groupBy("decade").agg(F.count(F.when(is_late(), 1)).alias("n_late"))
    return key_counts.join(late, "decade").select("decade", "n_restated", "n_new", "n_late")


def with_decade_of_year(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))


def publish_decades(collocations: DataFrame, path: str, decades: DataFrame | None = None) -> None:
    """Publish ``decades`` as a new committed version; other decades stay as stored.

    Readers take each decade from the newest committed version that replaced
    it, so a refreshed decade becomes visible whole, only once its write has
    committed, and nothing earlier is deleted.  A decade that lost all its
    collocations is replaced by none.
    """
    publish_version(collocations, path, "decade", decades)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    published = read_newest(spark, path, "decade",
                            "decade INT, w1 STRING, w2 STRING, npmi DOUBLE")
    return published.select(F.col("decade").cast("int"), "w1", "w2", "npmi")


def refresh_decades(stored_path: str, merged: DataFrame, decades: DataFrame,
                    stop_words: DataFrame, min_npmi: float = DEFAULT_MIN_NPMI,
                    rel_min_npmi: float = DEFAULT_REL_MIN_NPMI,
                    work_dir: str | None = None) -> None:
    """Rescore only ``decades`` from merged records and publish them whole."""
    kept = records.kept_from_records(merged, stop_words)
    touched = kept.join(maybe_broadcast(decades), "decade", "left_semi")
    result = CollocationRun(touched, "decade", work_dir).collocations(min_npmi, rel_min_npmi)
    publish_decades(result, stored_path, decades)


def merge_and_refresh(spark: SparkSession, data_dir: str, base: DataFrame, stored: str,
                      work_dir: str) -> None:
    """Merge the update feed into the records of the decades it touches and rescore those.

    ``base`` and the updates meet without the records that the word filters drop.
    """
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    parsed = materialize(records.countable_records(
        parsed_updates(read_table(spark, data_dir, "gram_updates")), stops), f"{work_dir}/updates")
    decades = with_decade_of_year(parsed).select("decade").distinct()
    touched = with_decade_of_year(base).join(maybe_broadcast(decades), "decade", "left_semi")
    refresh_decades(stored, merge_records(touched, parsed), decades, stops,
                    work_dir=f"{work_dir}/rescore")


def refresh_after_merge(spark: SparkSession, data_dir: str) -> tuple[CollocationRun, str]:
    """Store the base run per decade, then rescore only the decades updates touch.

    Returns the base run (its stages stay readable) and the path of the
    published, refreshed collocations.
    """
    work = new_run_dir(spark, "refresh")
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    base = materialize(records.countable_records(
        records.parse_records(read_gram_lines(spark, data_dir)).drop("rec_key"), stops), f"{work}/records")
    stored = f"{work}/collocations"
    base_run = CollocationRun(records.kept_from_records(base, stops), "decade", f"{work}/base")
    publish_decades(base_run.collocations(), stored)
    merge_and_refresh(spark, data_dir, base, stored, work)
    return base_run, stored


def refresh_collocations_after_merge(spark: SparkSession, data_dir: str,
                                     stored: str | None = None) -> DataFrame:
    """Collocations brought up to date after the update feed is merged.

    ``stored`` names collocations that ``publish_decades`` wrote for the same
    corpus; only the decades that updates touch are then scored and replaced
    there.  Without it, the corpus is scored first.
    """
    if stored is None:
        _, stored = refresh_after_merge(spark, data_dir)
    else:
        stops = records.stop_word_set(read_stop_words(spark, data_dir))
        base = records.countable_records(records.parse_records(read_gram_lines(spark, data_dir)), stops)
        merge_and_refresh(spark, data_dir, base, stored, new_run_dir(spark, "refresh"))
    return read_published(spark, stored)


def update_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the merge adds, removes or rescores.

    "Before" is read from the base run's own stages, which the refresh
    leaves untouched, so the corpus is scored once for both sides.
    """
    base_run, stored = refresh_after_merge(spark, data_dir)
    before = base_run.collocations().withColumnRenamed("npmi", "npmi_before")
    after = read_published(spark, stored).withColumnRenamed("npmi", "npmi_after")
    both = before.join(after, ["decade", "w1", "w2"], "full_outer")
    status = (F.when(F.col("npmi_before").isNull(), "added")
              .when(F.col("npmi_after").isNull(), "removed")
              .when(F.abs(F.col("npmi_before") - F.col("npmi_after")) > 1e-9, "rescored"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("decade", "w1", "w2", "status", "npmi_before", "npmi_after"))
