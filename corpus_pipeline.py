"""Turn raw documents into packed training sequences.

The stages, in order: drop documents of low quality, keep one document of each
group of near-duplicates, drop documents that contain benchmark items, mask
secrets, and pack what is left into sequences.  Every stage works on all
documents that the one before it kept and writes its result as Parquet, so a
failed stage starts again from the last table, not from the raw documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.contamination import find_items
from pairscore.llm.packing import pack_documents, read_vocabulary
from pairscore.llm.quality import score_quality, train_quality
from pairscore.llm.secrets import labelled_strings, mask_secrets, scan_secrets, train_ratios
from pairscore.llm.similar import near_duplicates
from pairscore.sources.stages import materialize, new_run_dir

MIN_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that rank with those marked good; all labels are learned from."""
    model = train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
    bad = score_quality(docs, model).where(F.col("score") < MIN_QUALITY)
    return _without(docs, bad)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id > component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_items(docs, items))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and ``n_chars`` counted anew."""
    masked = mask_secrets(scan_secrets(docs, train_ratios(labelled_strings(docs))))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return pack_documents(docs, read_vocabulary())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``; those without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}-{name}")
    return docs
