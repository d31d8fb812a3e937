"""Declared schemas of the input tables and a reader that never infers.

Each table is one Parquet file or folder named ``<name>.parquet`` inside a
data folder.  Reading with a declared schema keeps the plan stable and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAM_LINES = T.StructType([
    T.StructField("rec_key", T.LongType()),
    T.StructField("value", T.StringType()),
])

GRAM_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("min_pmi", T.StringType()),
    T.StructField("rel_min_pmi", T.StringType()),
    T.StructField("first_year", T.IntegerType()),
    T.StructField("last_year", T.IntegerType()),
    T.StructField("sample_fraction", T.DoubleType()),
])

STAGE_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

PAIR_JUDGMENTS = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("rater", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

RUN_FOLDERS = T.StructType([
    T.StructField("run_folder", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
])

SCHEMAS = {
    "gram_lines": GRAM_LINES,
    "gram_updates": GRAM_UPDATES,
    "stop_words": STOP_WORDS,
    "run_requests": RUN_REQUESTS,
    "stage_lines": STAGE_LINES,
    "pair_judgments": PAIR_JUDGMENTS,
    "run_folders": RUN_FOLDERS,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Give a narrow scan at least one partition per core of the cluster.

    A small file with one row group scans as a single task, which would
    then parse every line alone.  Rows are hashed on a unique ``key``:
    unlike round-robin, that needs no sort to stay deterministic when a
    task is retried.  A large corpus already scans in many splits and is
    returned unchanged, so it is never shuffled for this.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) cannot tell;
        # the scan is then left as it is.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism, key)
    return df


def read_gram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus lines, spread over the cluster for parsing."""
    return spread(read_table(spark, data_dir, "gram_lines"), "rec_key")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_sequence_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan Hadoop SequenceFiles of (64-bit number, text) records as ``rec_key, value``.

    This is the form in which the 2-gram corpus is published, compressed or not.
    ``createDataFrame`` would send every record through a Python worker.  The two
    steps that it ends with convert the records within the JVM and are enough here,
    as the files fix both types.  They need a classic SparkContext, so import a
    corpus once (``plans.imports``) and read the resulting table afterwards.
    """
    context = spark.sparkContext
    records = context.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    rows = context._jvm.SerDeUtil.toJavaArray(records._to_java_object_rdd())
    return DataFrame(spark._jsparkSession.applySchemaToPythonRDD(rows.rdd(), GRAM_LINES.json()), spark)
