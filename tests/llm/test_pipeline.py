"""Each stage of the corpus pipeline changes what it should and leaves the rest alone.

The secret below is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

SECRET = "password=Zq8vT2mLx9Rb4Wc7"


@pytest.fixture(scope="module")
def plain(spark):
    """Ordinary documents that hold neither secrets nor passages of the benchmark."""
    words = [f"{a}{b}" for a in ("har", "vel", "mon", "tis") for b in ("bor", "let", "ding", "sow", "per")]
    texts = [" ".join(words[(i * (n + 3) + n) % len(words)] + "aeiouy"[(i + n) % 6] for i in range(60))
             for n in range(12)]
    return list(enumerate(texts))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def ids(found):
    return sorted(row.doc_id for row in found.collect())


def test_quality_keeps_good_documents_and_drops_bad_ones(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    marked = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    shares = {row.quality: row.share for row in marked.join(
        kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.1


def test_one_of_each_group_of_near_duplicates_stays(spark, plain):
    copies = [(20, plain[3][1]), (21, plain[3][1] + " end"), (22, plain[5][1].upper())]
    docs = table(spark, plain + copies + [(30, ""), (31, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(len(plain)), 30, 31]


def test_documents_with_benchmark_items_go(spark, plain):
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    docs = table(spark, [*plain, (40, f"{plain[0][1]} {item} {plain[1][1]}"), (41, item)])
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == list(range(len(plain)))


def test_secrets_are_masked_and_other_texts_stay(spark, plain):
    docs = table(spark, [*plain, (50, f"{plain[0][1]} {SECRET} after")])
    found = {row.doc_id: row for row in corpus_pipeline.mask_document_secrets(spark, docs, "").collect()}
    assert {i: found[i].text for i, _ in plain} == dict(plain)
    masked = found[50]
    assert SECRET.split("=")[1] not in masked.text and masked.text.endswith(" after")
    assert masked.n_chars == len(masked.text)


def test_packing_places_every_document(spark, plain):
    docs = table(spark, [*plain, (60, "")])
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    tokens = packed.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max("doc_tokens").alias("all"))
    assert ids(tokens) == [*range(len(plain)), 60] and tokens.where("n != all").isEmpty()


def test_stages_handle_an_empty_table(spark):
    folder, docs = data_dir("sf0.001"), table(spark, [(0, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
