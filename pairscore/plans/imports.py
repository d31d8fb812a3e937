"""Import a corpus from the sequence files it is published in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.sources.stages import committed_folders, new_version
from pairscore.sources.tables import GRAM_LINES, read_sequence_lines


def import_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write every record of the files in ``source`` to the columnar ``table`` and read it.

    Nothing is parsed, trimmed or dropped.  Each import is a version of its own and
    replaces the earlier ones once it is complete, so importing a folder again
    doubles nothing, and an import that stops half-way leaves the table as it was.
    """
    read_sequence_lines(spark, source).write.parquet(new_version(table))
    return read_imported(spark, table)


def read_imported(spark: SparkSession, table: str) -> DataFrame:
    """The corpus lines of the latest complete import; none where there is no import yet."""
    versions = committed_folders(spark, f"{table.rstrip('/')}/version=*")
    if not versions:
        return spark.createDataFrame([], GRAM_LINES)
    return spark.read.schema(GRAM_LINES).parquet(versions[-1])
