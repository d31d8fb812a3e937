"""Labelled documents for training: all of them, or a bounded sample chosen by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def marked_documents(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all documents marked 0 or 1; of repeated ids one label is used."""
    return (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``key, text, label`` of at most ``limit`` labelled documents.

    The rows are those with the smallest hash of ``doc_id``, so the sample
    does not depend on how the tables are partitioned.  Only ids and labels
    are broadcast; ``limit`` bounds them.  Rows whose label or id is missing
    are left out; of repeated ids one label is used.
    """
    chosen = marked_documents(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").alias("key"), "text", "label")
