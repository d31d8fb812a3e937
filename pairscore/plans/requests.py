"""Submitted runs: argument validation and one collocation run per request.

Requests are validated from their typed text before any corpus data is
read.  Scores depend only on those years of a decade that a run's limits leave,
so every such part of a decade is scored once for all runs that share it, in one
scan of the corpus; every run then applies its own thresholds to the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.parsing import finite_number
from pairscore.operators import records
from pairscore.operators.joins import join_small
from pairscore.operators.select import selection_predicate
from pairscore.plans.run import CollocationRun
from pairscore.sources.stages import new_run_dir
from pairscore.sources.tables import read_gram_lines, read_stop_words, read_table

# Year limits scored in one pass over the corpus; more are processed in batches.
MAX_LIMITS_PER_PASS = 64


def validate_requests(requests: DataFrame) -> DataFrame:
    """``run_id, min_npmi, rel_min_npmi, status, reason`` for each request."""
    lo = finite_number(F.col("min_pmi"))
    rel = finite_number(F.col("rel_min_pmi"))
    first, last, frac = F.col("first_year"), F.col("last_year"), F.col("sample_fraction")
    reason = (F.when(lo.isNull(), F.lit("bad_min_pmi"))
              .when(rel.isNull(), F.lit("bad_rel_min_pmi"))
              .when(first.isNotNull() & last.isNotNull() & (first > last), F.lit("bad_year_range"))
              .when(frac.isNotNull() & ~((frac > 0) & (frac <= 1)), F.lit("bad_sample_fraction")))
    return requests.select(
        "run_id", lo.alias("min_npmi"), rel.alias("rel_min_npmi"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"))


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each submitted run by its typed arguments."""
    return validate_requests(read_table(spark, data_dir, "run_requests"))


def runnable_requests(requests: DataFrame) -> DataFrame:
    """Accepted, unsampled runs with their parsed thresholds and year limits."""
    checked = validate_requests(requests).where(F.col("status") == "accepted")
    limits = requests.select("run_id", "first_year", "last_year", "sample_fraction")
    return (checked.join(limits, "run_id")
            .where(F.col("sample_fraction").isNull() | (F.col("sample_fraction") == 1))
            .select("run_id", "min_npmi", "rel_min_npmi", "first_year", "last_year"))


def distinct_limits(runs: list[Row]) -> list[tuple[int | None, int | None]]:
    """The different year limits of some runs, in the order of their first use."""
    return list(dict.fromkeys((r.first_year, r.last_year) for r in runs))


def limits_with_year(years: list[tuple[int | None, int | None]]) -> Column:
    """Those of the limits that hold ``year``, as an array of structs with their ``place``."""
    year = F.col("year")
    limits = F.array(*[F.struct(F.lit(place).cast("bigint").alias("place"),
                                F.lit(first).cast("int").alias("first_year"),
                                F.lit(last).cast("int").alias("last_year"))
                       for place, (first, last) in enumerate(years)])
    return F.filter(limits, lambda r: (r["first_year"].isNull() | (year >= r["first_year"]))
                    & (r["last_year"].isNull() | (year <= r["last_year"])))


def years_left(first: Column, last: Column) -> Column:
    """What two limits leave of ``decade``: its first and last year as one number of two digits."""
    decade = F.col("decade").cast("bigint")
    # Missing limits are passed over.
    return F.greatest(first - decade, F.lit(0)) * 10 + F.least(last - decade, F.lit(9))


def _runs_over(kept: DataFrame, years: list[tuple[int | None, int | None]], runs: list[Row],
               work_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Collocations of all runs with one of these year limits, or those among ``pairs``.

    The limits are inlined as a literal array; each record is exploded into the
    parts of its decade that they leave and that hold its year, so no join is
    needed to assign records.  Most runs take most decades whole and share them.
    """
    parts = F.array_distinct(F.transform(
        limits_with_year(years), lambda r: years_left(r["first_year"], r["last_year"])))
    # One numeric key per part of a decade.
    tagged = kept.select(F.explode(parts).alias("_part"), "decade", "w1", "w2", "match_count").select(
        (F.col("decade").cast("bigint") * 100 + F.col("_part")).alias("part"), "w1", "w2", "match_count")
    run = CollocationRun(tagged, group="part", work_dir=work_dir)
    thresholds = kept.sparkSession.createDataFrame(
        [r for r in runs if (r.first_year, r.last_year) in years],
        "run_id BIGINT, min_npmi DOUBLE, rel_min_npmi DOUBLE, first_year INT, last_year INT")
    decade = F.floor(F.col("part") / 100).cast("int")
    wanted = run.totals.select("part", decade.alias("decade")).join(
        F.broadcast(thresholds), F.col("part") % 100 == years_left(F.col("first_year"), F.col("last_year")))
    relative = run.relative.withColumn("decade", decade)
    if pairs is not None:
        relative = join_small(relative, pairs, ["decade", "w1", "w2"], "left_semi")
    scored = join_small(relative, wanted.drop("decade"), "part")
    picked = scored.where(selection_predicate(F.col("min_npmi"), F.col("rel_min_npmi")))
    return picked.select("run_id", "decade", "w1", "w2", "npmi")


def collocations_of_runs(kept: DataFrame, runs: list[Row], work_dir: str,
                         pairs: DataFrame | None = None) -> DataFrame:
    """``run_id, decade, w1, w2, npmi``: what each run selects from kept records.

    ``pairs`` (``decade, w1, w2``) narrows the result, but not what is scored: a
    question about some pairs then need not list all collocations of every run.
    """
    years = distinct_limits(runs)
    out = kept.sparkSession.createDataFrame(
        [], "run_id BIGINT, decade INT, w1 STRING, w2 STRING, npmi DOUBLE")
    for i in range(0, len(years), MAX_LIMITS_PER_PASS):
        part = _runs_over(kept, years[i:i + MAX_LIMITS_PER_PASS], runs, f"{work_dir}/from{i}", pairs)
        out = out.unionByName(part) if i else part
    return out


def run_requested_collocations(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The whole run once per accepted, unsampled request, each with its own limits.

    Each run's collocations are also written to its own folder
    ``run_id=<id>`` under ``output_dir``.
    """
    runs = runnable_requests(read_table(spark, data_dir, "run_requests"))
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    work = new_run_dir(spark, "requests")
    # Submitted runs are a short list kept by hand; their arguments, not data,
    # come to the driver.
    accepted = runs.orderBy("run_id").collect()
    out = collocations_of_runs(kept, accepted, work)
    if not accepted:
        return out
    target = output_dir or f"{work}/collocations"
    out.write.mode("errorifexists").partitionBy("run_id").parquet(target)
    schema = "decade INT, w1 STRING, w2 STRING, npmi DOUBLE, run_id BIGINT"
    return spark.read.schema(schema).parquet(target).select(
        "run_id", "decade", "w1", "w2", "npmi")
