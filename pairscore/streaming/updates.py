"""The update feed read as a stream.

Every job keeps its progress in a checkpoint folder and what it knows of
earlier batches in logs beside it, so a stopped job restarts where it left
off without emitting or counting an update twice.  Each micro-batch adds its
new updates, or the sums over them, to a log; readers add the sums up.  A
batch replayed after a restart finds what it has committed and writes only
the rest.

The logs are plain tables and not operator state: state reports figures on all
its partitions from every task, so its cost grows with the square of their number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairscore.functions import parsing as P
from pairscore.operators import records
from pairscore.operators.joins import maybe_broadcast
from pairscore.plans import updates as U
from pairscore.plans.run import CollocationRun, DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI
from pairscore.sources.stages import (committed_folders, materialize, new_run_dir, new_version,
                                      publish_version, read_newest)
from pairscore.sources.tables import (GRAM_UPDATES, read_gram_lines, read_stop_words,
                                      table_path)

MERGE_COLUMNS = "ngram STRING, year INT, match_count BIGINT, decade INT"
UPDATE_COLUMNS = "update_id BIGINT, scanned_at TIMESTAMP, arrived_at TIMESTAMP"


#: Every batch looks up the updates of earlier ones, and the refresh rescores the decades it
#: touches.  Batches are therefore sized by what a job can work on, however many files that is.
BYTES_PER_BATCH = 1 << 30


def read_update_stream(spark: SparkSession, data_dir: str,
                       bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The ``gram_updates`` table as a file stream with its declared schema.

    A folder is watched for new files; a single file is read as a one-file
    stream through a name filter on its folder.
    """
    path = table_path(data_dir, "gram_updates")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = (spark.readStream.schema(GRAM_UPDATES)
              .option("maxBytesPerTrigger", bytes_per_batch))
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def take_batches(stream: DataFrame, checkpoint: str,
                 take: Callable[[DataFrame, int], None]) -> None:
    """Hand all batches that are there to ``take``, each with its number."""
    _run_to_end(stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def write_batch_once(batch: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a micro-batch as a committed version, unless a replay already committed it.

    A restarted stream replays its last unfinished batch with the same
    rows; a committed earlier attempt is kept and the replay writes nothing.
    """
    spark = batch.sparkSession
    if committed_folders(spark, f"{folder}/version=*"):
        return
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(new_version(folder))


def read_log(spark: SparkSession, log_path: str, schema: T.StructType | str) -> DataFrame:
    """All rows that committed batches wrote to a log."""
    folders = committed_folders(spark, f"{log_path}/_batch=*/version=*")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def log_new_updates(spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str) -> DataFrame:
    """Log each update of a batch once, unless an earlier batch had it, and read these back."""
    folder = f"{log_path}/_batch={batch_id}"
    earlier = [path for path in committed_folders(spark, f"{log_path}/_batch=*/version=*")
               if f"/_batch={batch_id}/" not in path]
    new = batch.dropDuplicates(["update_id"])
    if earlier:
        seen = (batch.sparkSession.read.schema(GRAM_UPDATES).parquet(*earlier)
                .select(F.col("update_id").alias("_seen")))
        new = new.join(seen, F.col("update_id").eqNullSafe(F.col("_seen")), "left_anti")
    write_batch_once(new, folder)
    return spark.read.schema(GRAM_UPDATES).parquet(*committed_folders(spark, f"{folder}/version=*"))


def dedupe_update_deliveries(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Each update passed on once, however late or often it was delivered."""
    work = work_dir or new_run_dir(spark, "dedupe")
    take_batches(read_update_stream(spark, data_dir), f"{work}/checkpoint",
                 lambda batch, batch_id: log_new_updates(spark, batch, batch_id, f"{work}/updates"))
    return read_log(spark, f"{work}/updates", GRAM_UPDATES)


def daily_update_arrivals(spark: SparkSession, data_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Per UTC arrival date: rows, distinct updates, late and malformed updates.

    Each batch counts its delivered rows, and then those of its updates that no
    earlier batch delivered.  Copies of an update are identical, so they share
    an arrival date.
    """
    work = work_dir or new_run_dir(spark, "arrivals")
    date = utc_date("arrived_at").alias("arrival_date")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.groupBy(date).agg(F.count(F.lit(1)).alias("n_rows")),
                         f"{work}/rows/_batch={batch_id}")
        new = log_new_updates(spark, batch, batch_id, f"{work}/distinct")
        write_batch_once(new.groupBy(date).agg(
            F.count(F.lit(1)).alias("n_updates"),
            F.count(F.when(U.is_late(), 1)).alias("n_late"),
            F.count(F.when(~P.line_parses(F.col("value")), 1)).alias("n_malformed")),
            f"{work}/updates/_batch={batch_id}")

    take_batches(read_update_stream(spark, data_dir), f"{work}/checkpoint", count_batch)

    def totals(log: str, *names: str) -> DataFrame:
        counted = read_log(spark, f"{work}/{log}",
                           ", ".join(["arrival_date DATE", *[f"{name} BIGINT" for name in names]]))
        return counted.groupBy("arrival_date").agg(*[F.sum(name).alias(name) for name in names])

    per_update = ("n_updates", "n_late", "n_malformed")
    return totals("rows", "n_rows").join(totals("updates", *per_update), "arrival_date", "left").select(
        "arrival_date", "n_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in per_update])


def stream_update_pair_counts(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Running pair counts of the distinct updates that pass every filter."""
    work = work_dir or new_run_dir(spark, "update-counts")
    stops = records.stop_word_set(read_stop_words(spark, data_dir))

    def add_up(counted: DataFrame, c12: str, n_updates: F.Column) -> DataFrame:
        return counted.groupBy("decade", "w1", "w2").agg(
            F.sum(c12).alias("c12"), F.sum(n_updates).alias("n_updates"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        new = log_new_updates(spark, batch, batch_id, f"{work}/updates")
        kept = records.kept_records(new.select(F.col("update_id").alias("rec_key"), "value"), stops)
        write_batch_once(add_up(kept, "match_count", F.lit(1)), f"{work}/counts/_batch={batch_id}")

    take_batches(read_update_stream(spark, data_dir), f"{work}/checkpoint", count_batch)
    counts = read_log(spark, f"{work}/counts",
                      "decade INT, w1 STRING, w2 STRING, c12 BIGINT, n_updates BIGINT")
    return add_up(counts, "c12", F.col("n_updates"))


def stream_collocations_with_updates(spark: SparkSession, data_dir: str,
                                     min_npmi: float = DEFAULT_MIN_NPMI,
                                     rel_min_npmi: float = DEFAULT_REL_MIN_NPMI,
                                     work_dir: str | None = None) -> DataFrame:
    """Collocations kept current while updates stream in.

    The base records that pass the word filters are stored once, partitioned by
    decade, and the base collocations published per decade.  Each micro-batch logs its parsed
    updates, then rescores only the decades it touches from the base
    records and every logged update of those decades (partition pruning
    reads nothing else), and replaces those decades' partitions whole.
    """
    work = work_dir or new_run_dir(spark, "live")
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    base_path, log_path, published = f"{work}/base_records", f"{work}/update_log", f"{work}/collocations"
    base = records.countable_records(records.parse_records(read_gram_lines(spark, data_dir)), stops).select(
        "ngram", "year", "match_count",
        (F.col("year") - F.col("year") % 10).cast("int").alias("decade"))
    # A restart finds the base tables committed by the first start and keeps them.
    if not committed_folders(spark, f"{base_path}/version=*"):
        publish_version(base, base_path, "decade")
    base_rows = read_newest(spark, base_path, "decade", MERGE_COLUMNS)
    if not committed_folders(spark, f"{published}/version=*"):
        base_run = CollocationRun(records.kept_from_records(base_rows, stops),
                                  "decade", f"{work}/initial-{uuid.uuid4().hex}")
        U.publish_decades(base_run.collocations(min_npmi, rel_min_npmi), published)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = U.parsed_updates(batch).withColumn(
            "decade", (F.col("year") - F.col("year") % 10).cast("int"))
        write_batch_once(parsed, f"{log_path}/_batch={batch_id}", partition_by="decade")

        def written(batches: str) -> DataFrame:
            folders = committed_folders(spark, f"{log_path}/_batch={batches}/version=*")
            return (spark.read.schema(f"{MERGE_COLUMNS}, {UPDATE_COLUMNS}")
                    .option("basePath", log_path).parquet(*folders))

        # Written once: merging, rescoring and publishing all ask for these few decades.
        touched = maybe_broadcast(materialize(written(str(batch_id)).select("decade").distinct(),
                                              f"{work}/touched-{batch_id}-{uuid.uuid4().hex}"))
        logged = written("*").join(touched, "decade", "left_semi")
        merged = U.merge_records(base_rows.join(touched, "decade", "left_semi"),
                                 records.countable_records(logged, stops))
        U.refresh_decades(published, merged, touched, stops, min_npmi, rel_min_npmi,
                          f"{work}/rescore-{batch_id}-{uuid.uuid4().hex}")

    take_batches(read_update_stream(spark, data_dir), f"{work}/checkpoint", apply_batch)
    return U.read_published(spark, published)
