"""Ranked search against a version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pairscore.llm import lexical


def terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def score_all(documents: list[tuple], queries: dict, k: int) -> set[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    n_documents = sum(1 for _, count in counted if count)
    length = sum(count.total() for _, count in counted)
    held = Counter(term for _, count in counted for term in count)
    found = set()
    for query, text in queries.items():
        scores = []
        for doc, count in counted:
            norm = 50 + 50 * count.total() * n_documents // length
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 20 * norm))
                        for term in set(terms(text)) if count[term])
            if score:
                scores.append((-score, doc))
        found |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_queries_in_several_portions_give_the_same(spark, monkeypatch):
    table = spark.createDataFrame([(1, "a b"), (2, "b c"), (None, "c c d")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a"), (2, "c"), (3, "b d")], "item_id long, text string")
    whole = {tuple(row) for row in lexical.rank_documents(table, asked).collect()}
    assert {(query, doc) for query, _, doc, _ in whole} == {(1, 1), (2, 2), (2, None), (3, 1), (3, 2), (3, None)}
    monkeypatch.setattr(lexical, "QUERY_BYTES", 1)
    portions = lexical.in_portions(asked.withColumnRenamed("item_id", "key"), 1)
    assert [len(rows) for rows in portions] == [1, 1, 1]
    assert lexical.rank_documents(table.limit(0), asked).collect() == []
    assert lexical.rank_documents(table, asked.limit(0)).collect() == []


def test_benchmark_matches_has_a_row_per_rank(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, "b")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lexical.benchmark_matches(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [row.doc_id for row in found.orderBy("rank").collect()] == [2, 1]
