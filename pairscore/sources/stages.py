"""Stage folders: where each job of a run leaves its relation for the next.

Stages are written as Parquet under a run folder inside the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster names a
shared file system.  Reading a stage back cuts the lineage, so a lost
executor recomputes from the stage, not from the raw corpus.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, tag: str) -> str:
    """A fresh folder for one run's stages; nothing else is ever written there."""
    return f"{checkpoint_root(spark)}/pairscore/{tag}-{uuid.uuid4().hex}"


# Stages are mostly words, which the default codec hardly shrinks.
CODEC = "zstd"


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet stage at a new ``path`` and read it back."""
    writer = df.write.mode("errorifexists").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The schema is known, so reading back starts no footer-inference job.
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def new_version(path: str) -> str:
    """A new ``version=<id>`` folder under ``path``; ids sort by creation time.

    Outputs that reruns must replace are written as versions, never over
    earlier files: readers take the newest version, and nothing is deleted.
    """
    return f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` whose write job committed (``_SUCCESS``)."""
    return sorted(marker.rsplit("/", 1)[0]
                  for marker in matching_paths(spark, f"{pattern.rstrip('/')}/_SUCCESS"))


def publish_version(df: DataFrame, path: str, key: str, replaced: DataFrame | None = None) -> str:
    """Write ``df``, partitioned by ``key``, as a version that replaces some keys.

    Without ``replaced`` those are the keys that ``df`` holds.  With it, keys that
    now have no rows are replaced too, so that their earlier rows disappear.  The
    list of keys is written first; it counts only once the rows have committed.
    Rows are rebalanced on the key, so each is written as a few well-sized files.
    """
    version = new_version(path)
    if replaced is not None:
        replaced.select(key).distinct().write.parquet(
            version.replace("/version=", "-replaced/version="))
    (df.hint("rebalance", key).write.mode("errorifexists").option("compression", CODEC)
     .partitionBy(key).parquet(version))
    return version


def read_newest(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Rows of the newest committed version that replaced each value of ``key``, a whole number.

    Only committed versions are read, so a write that stopped half-way is
    never seen.  ``schema`` names all data columns, so versions without rows
    can be read as well.  The names of the folders tell which version holds which
    keys, so no row is read to find the newest ones, and other folders are skipped.
    """
    root = path.rstrip("/")
    folders = committed_folders(spark, f"{root}/version=*")
    if not folders:
        return spark.createDataFrame([], schema)
    names = {folder.rsplit("/", 1)[1] for folder in folders}
    newest: dict[int, str] = {}
    for folder in matching_paths(spark, f"{root}/version=*/{key}=*"):
        name, value = folder.rsplit("/", 2)[1:]
        if name in names and not value.endswith("=__HIVE_DEFAULT_PARTITION__"):
            number = int(value.split("=", 1)[1])
            newest[number] = max(newest.get(number, ""), name)
    lists = [folder for folder in committed_folders(spark, f"{root}-replaced/version=*")
             if folder.rsplit("/", 1)[1] in names]
    if lists:
        replaced = (spark.read.schema(f"{key} INT, version STRING")
                    .option("basePath", f"{root}-replaced").parquet(*lists))
        for number, version in replaced.groupBy(key).agg(F.max("version")).collect():
            if number is not None:
                newest[number] = max(newest.get(number, ""), f"version={version}")
    keys = defaultdict(list)
    for number, name in newest.items():
        keys[name.split("=", 1)[1]].append(number)
    current = F.lit(False)
    for version, numbers in keys.items():
        current = current | ((F.col("version") == version) & F.col(key).isin(numbers))
    return (spark.read.schema(f"{schema}, version STRING").option("basePath", root)
            .parquet(*folders).where(current).drop("version"))
