"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from pairscore.operators import joins, records, scores
from pairscore.plans import own_texts, reports, stages
from pairscore.sources.stages import publish_version, read_newest
from pairscore.sources.tables import read_gram_lines, read_stop_words, read_table
from tests.conftest import data_dir

SLOW_OR_UNBOUNDED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def run(spark):
    return stages.corpus_run(spark, data_dir("sf0.001"))


def test_parse_reads_only_the_line_columns_and_broadcasts_stop_words(spark):
    sf = data_dir("sf0.001")
    stops = records.stop_word_set(read_stop_words(spark, sf))
    text = plan(records.kept_records(read_gram_lines(spark, sf), stops))
    assert "ReadSchema: struct<rec_key:bigint,value:string>" in text
    assert text.count("BroadcastHashJoin") == 2 and "LeftAnti" in text
    assert not any(op in text for op in SLOW_OR_UNBOUNDED)


def test_counting_aggregates_on_the_map_side(run):
    text = plan(run.kept.groupBy("decade", "w1", "w2").count())
    assert "partial_count" in text


def test_scoring_has_no_window_over_a_decade_and_no_python(run):
    text = plan(scores.score_pairs(run.pairs, run.totals))
    assert "Window" not in text
    assert "partial_sum" in text
    assert not any(op in text for op in SLOW_OR_UNBOUNDED)


def test_large_second_word_counts_are_hashed_and_the_pairs_not_sorted_again(run, monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda table: False)
    text = plan(scores.score_pairs(run.pairs, run.totals, "decade", True, run.lefts, run.rights))
    assert text.count("ShuffledHashJoin [decade") == 1


def test_places_of_many_collocations_are_found_without_sorting_them(spark, monkeypatch):
    documents = spark.createDataFrame(
        [(1, "kor vel dun\n\nkor vel", "a"), (1, "kor vel", "a"), (2, "vel kor vel", None),
         (3, None, "a"), (4, "", "b"), (None, "kor vel", "b"), (None, "dun kor vel", "a")],
        "doc_id bigint, text string, source string")
    found = spark.createDataFrame([("a", "kor", "vel"), ("a", "kor", "vel"), (None, "kor", "vel")],
                                  "source string, w1 string, w2 string")
    few = own_texts.concordance(documents, found).collect()
    monkeypatch.setattr(own_texts, "is_small", lambda table: False)
    places = own_texts.concordance(documents, found)
    text = plan(places)
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    assert len(few) == 5 and sorted(map(str, places.collect())) == sorted(map(str, few))


def test_large_parts_of_documents_are_counted_in_smaller_shares(spark, tmp_path, monkeypatch):
    # Texts made up for the test, with copies and missing values.
    spark.createDataFrame(
        [(i % 3 or None, f"kor vel dun kor {'ab'[i % 2]} vel", ("a", "b", None)[i % 3]) for i in range(30)]
        + [(1, None, "a"), (2, "", "a")], "doc_id bigint, text string, source string",
    ).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    documents = read_table(spark, str(tmp_path), "documents")
    stops = spark.createDataFrame([("dun", "default")], "word string, list_name string")
    assert own_texts.in_small_shares(documents) is documents
    whole = own_texts.text_collocations(documents, stops, -1.0).collect()
    monkeypatch.setattr(own_texts, "BYTES_PER_TASK", 300)
    assert 2 <= own_texts.in_small_shares(documents).rdd.getNumPartitions() <= own_texts.MOST_SHARES
    shared = own_texts.text_collocations(documents, stops, -1.0).collect()
    assert whole and sorted(map(str, shared)) == sorted(map(str, whole))


def test_selection_broadcasts_the_per_decade_sums(run):
    text = plan(run.collocations())
    assert "BroadcastHashJoin [decade" in text
    assert "partial_sum(npmi" in text


def test_top_k_limits_each_task_before_the_shuffle(spark):
    text = plan(reports.top_collocations_per_decade(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_newest_versions_are_found_without_reading_rows(spark, tmp_path):
    path, schema = f"{tmp_path}/published", "decade int, w1 string"

    def publish(rows, replaced=None):
        publish_version(spark.createDataFrame(rows, schema), path, "decade",
                        replaced and spark.createDataFrame([(d,) for d in replaced], "decade int"))

    assert read_newest(spark, path, "decade", schema).collect() == []
    publish([(1980, "old"), (1980, "old"), (1990, "kept"), (1990, "kept"), (2000, "gone"), (None, "no decade")])
    publish([(1980, "new"), (1980, None)], replaced=[1980, 2000, None])
    (tmp_path / "published/version=9/decade=1990").mkdir(parents=True)  # a write that never committed
    found = read_newest(spark, path, "decade", schema)
    text = plan(found)
    assert "Join" not in text and "Aggregate" not in text and "PartitionFilters: [(" in text
    assert sorted(map(str, found.select("decade", "w1").collect())) == [
        "Row(decade=1980, w1='new')", "Row(decade=1980, w1=None)",
        "Row(decade=1990, w1='kept')", "Row(decade=1990, w1='kept')"]
    publish([], replaced=[1980, 1990])
    assert read_newest(spark, path, "decade", schema).collect() == []
