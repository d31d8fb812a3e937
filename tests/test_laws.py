"""Invariants of the run and its reports on the real tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pairscore.operators import records
from pairscore.plans import reports, stages
from pairscore.plans.run import CollocationRun
from pairscore.sources.tables import read_gram_lines, read_stop_words
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def run(spark):
    return stages.corpus_run(spark, data_dir(SF))


def test_marginals_and_counts(run):
    n = {r.decade: r.n for r in run.totals.collect()}
    rows = run.scored.collect()
    assert len(rows) == run.pairs.count()
    by_first, by_second, total = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.n == n[r.decade]
        assert r.c12 <= min(r.c1, r.c2)
        by_first[(r.decade, r.w1)] += r.c12
        by_second[(r.decade, r.w2)] += r.c12
        total[r.decade] += r.c12
    assert total == n
    for r in rows:
        assert by_first[(r.decade, r.w1)] == r.c1 and by_second[(r.decade, r.w2)] == r.c2


def test_swapping_words_keeps_scores(spark, run):
    stops = records.stop_word_set(read_stop_words(spark, data_dir(SF)))
    kept = records.kept_records(read_gram_lines(spark, data_dir(SF)), stops)
    swapped = CollocationRun(kept.select("rec_key", "year", "decade", F.col("w2").alias("w1"),
                                         F.col("w1").alias("w2"), "match_count"))
    a = {(r.decade, r.w1, r.w2): r.npmi for r in run.scored.collect()}
    b = {(r.decade, r.w2, r.w1): r.npmi for r in swapped.scored.collect()}
    assert a.keys() == b.keys()
    for k, v in a.items():
        assert (v is None and b[k] is None) or v == pytest.approx(b[k], abs=1e-12)


def test_raising_a_threshold_never_adds_rows(run):
    loose = {tuple(r) for r in run.collocations(0.3, 0.2).collect()}
    strict = {tuple(r) for r in run.collocations(0.6, 0.2).collect()}
    stricter = {tuple(r) for r in run.collocations(0.6, 0.5).collect()}
    assert strict <= loose and stricter <= strict


def test_relative_shares_sum_to_one(run):
    sums = defaultdict(float)
    for r in run.relative.where(F.col("rel_npmi").isNotNull()).collect():
        sums[r.decade] += r.rel_npmi
    assert sums and all(v == pytest.approx(1.0, abs=1e-9) for v in sums.values())


def test_threshold_sweep_never_rises(spark):
    counts = defaultdict(list)
    for r in sorted(reports.threshold_sweep(spark, data_dir(SF)).collect(),
                    key=lambda r: (r.decade, r.min_npmi)):
        counts[r.decade].append(r.n_selected)
    assert all(len(v) == 10 and v == sorted(v, reverse=True) for v in counts.values())


def test_report_totals_add_up(spark, run):
    n_lines = spark.read.parquet(f"{data_dir(SF)}/gram_lines.parquet").count()
    drops = {r.reason: r.n_lines for r in reports.filter_drop_report(spark, data_dir(SF)).collect()}
    assert sum(drops.values()) == n_lines
    parsed = stages.parse_gram_records(spark, data_dir(SF)).count()
    quarantined = stages.quarantine_malformed_lines(spark, data_dir(SF)).count()
    assert parsed + quarantined == n_lines
    n = {r.decade: r.n for r in run.totals.collect()}
    first, second = defaultdict(int), defaultdict(int)
    for r in reports.word_position_counts(spark, data_dir(SF)).collect():
        first[r.decade] += r.c_first
        second[r.decade] += r.c_second
    assert first == n and second == n
