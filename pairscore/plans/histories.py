"""Word pairs over time: when their bond changed, and their whole history on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.functions import scoring as S
from pairscore.operators.joins import join_small
from pairscore.operators.select import check_threshold, selection_predicate
from pairscore.plans.run import DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI, CollocationRun
from pairscore.plans.stages import corpus_run
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_table

#: Fewest scored decades on either side of a break.
SIDE = 2
#: Stored pairs per bucket, about; a look-up reads only the buckets of its pairs.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 16
#: Up to so many first words are looked for in the Bloom filters of the stored files.
FILTERED_WORDS = 10


def history_breaks(scored: DataFrame) -> DataFrame:
    """The decade that best splits each pair's scores into before and after.

    Every place with at least ``SIDE`` scored decades on both sides is tried.  The best
    one leaves the smallest sum of squared distances from the means of the two sides; of
    equal ones the earliest counts.  Running sums give all of them in one pass over a
    pair's decades, of which there are few.
    """
    pair = Window.partitionBy("w1", "w2")
    upto = pair.orderBy("decade")
    x = F.col("x")
    sums = (scored.select("w1", "w2", "decade", S.rounded(F.col("npmi")).alias("x")).where("x is not null")
            .withColumn("n", F.count("*").over(pair)).where(F.col("n") >= 2 * SIDE)
            .withColumn("k", F.row_number().over(upto)).withColumn("next", F.lead("decade").over(upto))
            .withColumn("before", F.sum(x).over(upto)).withColumn("square", F.sum(x * x).over(upto))
            .withColumn("all", F.sum(x).over(pair)).withColumn("all_square", F.sum(x * x).over(pair)))
    before, after = F.col("before"), F.col("all") - F.col("before")
    left = F.col("n") - F.col("k")
    cost = F.col("all_square") - before * before / F.col("k") - after * after / left
    split = F.struct(F.round(cost, 9).alias("cost"), "k", F.col("next").alias("break_decade"),
                     (before / F.col("k")).alias("mean_before"), (after / left).alias("mean_after"))
    return (sums.where((F.col("k") >= SIDE) & (left >= SIDE))
            .groupBy("w1", "w2").agg(F.first("n").cast("int").alias("n_decades"), F.min(split).alias("best"))
            .select("w1", "w2", "n_decades", "best.break_decade", "best.mean_before", "best.mean_after"))


def pair_history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the bond between two words of the corpus changed most."""
    return history_breaks(corpus_run(spark, data_dir).scored)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("w1", "w2"), F.lit(buckets)).cast("int")


def store_histories(run: CollocationRun, folder: str, min_npmi: float = DEFAULT_MIN_NPMI,
                    rel_min_npmi: float = DEFAULT_REL_MIN_NPMI, buckets: int = MIN_BUCKETS) -> DataFrame:
    """Store every scored pair once, so that single pairs are found without a scan.

    Pairs are dealt into buckets by their hash and sorted within them, and the files
    carry Bloom filters of the first words.
    """
    chosen = selection_predicate(check_threshold("min_npmi", min_npmi),
                                 check_threshold("rel_min_npmi", rel_min_npmi))
    rows = run.relative.select(
        "w1", "w2", run.group, "c12", F.when(F.col("n") > 0, F.col("c12") / F.col("n")).alias("share"),
        "npmi", F.coalesce(chosen, F.lit(False)).alias("selected"), _bucket(buckets).alias("bucket"))
    (rows.repartition(buckets, "bucket").sortWithinPartitions("bucket", "w1", "w2", run.group)
     .write.option("parquet.bloom.filter.enabled#w1", "true").partitionBy("bucket").parquet(folder))
    schema = rows.select(*[c for c in rows.columns if c != "bucket"], "bucket").schema
    return run.spark.read.schema(schema).parquet(folder)


def look_up_pairs(stored: DataFrame, buckets: int, pairs: DataFrame, folder: str) -> DataFrame:
    """All stored rows of the distinct ``w1, w2`` in ``pairs``; unknown pairs give none.

    ``stored`` has so many ``buckets`` (``store_histories``); the pairs are written to ``folder`` first.
    The driver receives the numbers of the buckets, and the first words if they are few.
    """
    wanted = materialize(pairs.select("w1", "w2").distinct(), folder)
    found = [row[0] for row in wanted.select(_bucket(buckets)).distinct().collect()]
    words = [row.w1 for row in wanted.select("w1").distinct().limit(FILTERED_WORDS + 1).collect()]
    read = stored.where(F.col("bucket").isin(found))
    if len(words) <= FILTERED_WORDS:
        read = read.where(F.col("w1").isin(words))
    return join_small(read, wanted, ["w1", "w2"], "left_semi").drop("bucket")


def look_up_pair_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every pair that people judged, whatever the decade they judged it in."""
    run = corpus_run(spark, data_dir)
    buckets = max(MIN_BUCKETS, run.scored.count() // BUCKET_ROWS)
    stored = store_histories(run, f"{run.work_dir}/histories", buckets=buckets)
    judged = read_table(spark, data_dir, "pair_judgments").select(
        *[F.regexp_replace(word, r"^\s+|\s+$", "").alias(word) for word in ("w1", "w2")])
    return look_up_pairs(stored, buckets, judged, f"{new_run_dir(spark, 'look-up')}/pairs")
