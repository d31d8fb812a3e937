"""Jobs over the history of pairs and words: breaks, look-ups, overlaps, intervals, vectors."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from pairscore.operators import records
from pairscore.plans import histories, intervals, sketches
from pairscore.plans.run import CollocationRun
from pairscore.plans.stages import corpus_run
from pairscore.sources.tables import read_gram_lines, read_stop_words
from tests.conftest import data_dir

KEPT = "rec_key long, decade int, w1 string, w2 string, match_count long"


def test_break_is_the_split_with_the_least_cost(spark):
    draw = random.Random(4)
    rows = {}
    for pair in range(60):
        decades = sorted(draw.sample(range(1700, 2000, 10), draw.randint(2, 12)))
        level = [draw.choice([0.1, 0.5]) for _ in range(2)]
        rows[f"w{pair}"] = [(decade, round(level[decade > 1850] + draw.choice([0, 0.1, 0.2]), 9))
                            for decade in decades]
    table = spark.createDataFrame(
        [(word, "x", decade, score) for word, history in rows.items() for decade, score in history]
        + [("w0", "x", 2010, None)], "w1 string, w2 string, decade int, npmi double")
    want = {}
    for word, history in rows.items():
        splits = []
        for at in range(2, len(history) - 1):
            sides = [np.array([score for _, score in part]) for part in (history[:at], history[at:])]
            cost = sum(((side - side.mean()) ** 2).sum() for side in sides)
            splits.append((round(cost, 9), at, history[at][0], *(round(side.mean(), 9) for side in sides)))
        if splits:
            want[word] = (len(history), *min(splits)[2:])
    found = {row.w1: (row.n_decades, row.break_decade, round(row.mean_before, 9), round(row.mean_after, 9))
             for row in histories.history_breaks(table).collect()}
    assert found == want


def test_look_up_reads_only_the_buckets_of_its_pairs(spark):
    rows = [(n, 1900 + n % 3 * 10, f"a{n % 50}", f"b{n % 70}", 1 + n % 5) for n in range(2000)]
    run = CollocationRun(spark.createDataFrame(rows, KEPT))
    stored = histories.store_histories(run, f"{run.work_dir}/histories", buckets=32)
    few = spark.createDataFrame([("a1", "b1"), ("a1", "b1"), ("a2", "b2"), ("no", "such")], "w1 string, w2 string")
    found = histories.look_up_pairs(stored, 32, few, f"{run.work_dir}/few")
    want = stored.where("w1 = 'a1' and w2 = 'b1' or w1 = 'a2' and w2 = 'b2'").drop("bucket")
    assert sorted(found.collect()) == sorted(want.collect()) != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "PushedFilters: [In(w1" in plan
    read = stored.where("bucket in (select pmod(xxhash64(w1, w2), 32) from values ('a1', 'b1'), "
                        "('a2', 'b2'), ('no', 'such') as t(w1, w2))").selectExpr("input_file_name()").distinct()
    assert read.count() <= 3 < len(stored.inputFiles())
    none = histories.look_up_pairs(stored, 32, few.limit(0), f"{run.work_dir}/none")
    assert none.collect() == []


def test_overlaps_of_large_decades_are_close(spark):
    kept = spark.sql("""
        select int(1900 + 10 * d) decade, concat('a', p + d * 20000) w1, 'b' w2
        from (select explode(sequence(0, 2)) d), lateral (select explode(sequence(1, 60000)) p)""")
    summaries = sketches.pair_summaries(kept.unionAll(kept.where("decade = 1900"))).cache()
    assert summaries.selectExpr("max(length(pairs))").first()[0] < 200_000
    found = {(row.decade_a, row.decade_b): row for row in sketches.summary_overlaps(summaries).collect()}
    assert set(found) == {(1900, 1910), (1900, 1920), (1910, 1920)}
    for (a, b), row in found.items():
        apart = (b - a) * 2000
        assert abs(row.n_common - (60000 - apart)) <= 0.05 * (60000 + apart)
        assert abs(row.n_either - (60000 + apart)) <= 0.05 * (60000 + apart)


def test_intervals_hold_the_stated_share_of_resampled_scores(spark):
    folder = data_dir("sf0.001")
    run = corpus_run(spark, folder)
    found = intervals.score_intervals(run, run.collocations()).toPandas()
    assert (found.low <= found.high).all() and len(found) == run.collocations().count()
    stops = records.stop_word_set(read_stop_words(spark, folder))
    kept = records.kept_records(read_gram_lines(spark, folder), stops).toPandas()
    draw = np.random.default_rng(9)
    good = total = 0
    for decade, rows in kept.groupby("decade"):
        here = found[found.decade == decade]
        if here.empty:
            continue
        # Independent resamplings, of which the interval knows nothing.
        counts = rows.match_count.to_numpy()[:, None] * draw.poisson(1, (len(rows), 1000))
        first, second = rows.w1.to_numpy(), rows.w2.to_numpy()
        n = counts.sum(axis=0)
        for row in here.itertuples():
            is_first, is_second = first == row.w1, second == row.w2
            c12, c1, c2 = (counts[which].sum(axis=0) for which in (is_first & is_second, is_first, is_second))
            real = (c12 > 0) & (c12 != n)
            c12, c1, c2, m = c12[real], c1[real], c2[real], n[real]
            scores = np.log(c12 * (m / c1) / c2) / -np.log(c12 / m)
            good += ((scores < row.low - 1e-9).mean() <= 0.12 and (scores <= row.low + 1e-9).mean() >= 0.01
                     and (scores > row.high + 1e-9).mean() <= 0.12 and (scores >= row.high - 1e-9).mean() >= 0.01)
            total += 1
    assert good >= 0.95 * total


@pytest.fixture(scope="module")
def company(spark):
    """Two groups of first words that keep different company, and a decade with two words only."""
    draw = random.Random(3)
    rows = [(1900, f"{side}{n}", f"{side}-{m}", 0.3 + draw.random() / 2)
            for side, n, m in itertools.product("ab", range(12), range(40)) if draw.random() < 0.6]
    rows += [(1900, f"a{n}", f"b-{n}", 0.05) for n in range(12)] + [(1910, "x", "y", 0.5), (1910, "x", "z", 0.5)]
    return spark.createDataFrame(rows, "decade int, first string, second string, score double")


def test_resampled_counts_are_made_only_for_the_selected_words(spark):
    run = corpus_run(spark, data_dir("sf0.001"))
    one = run.collocations().orderBy("decade", "w1", "w2").limit(1)
    assert intervals.score_intervals(run, one).count() == 1
    for name in ("c12", "c1", "c2"):
        assert spark.read.parquet(f"{run.work_dir}/resampled-{name}").count() == 1


def test_packed_vectors_come_back_unchanged():
    vectors = np.array([[0, 255], [1, 256], [2**16, 0], [2**32, 7], [2.0**60, 1]])
    column = intervals.packed(vectors)
    assert [len(value) for value in column.to_pylist()] == [2, 4, 8, 16, 16]
    assert (intervals.unpacked(column, 2) == vectors).all()


def test_resamplings_follow_from_the_hash_of_the_key(spark):
    keys = [0, 1, -5, 2**62 + 3]
    rows = spark.createDataFrame([(key,) for key in keys], "key long").selectExpr(
        "transform(sequence(1, 6), n -> shiftrightunsigned(xxhash64(key, n, 7), 1) / double(9223372036854775808)) shares")
    shares = np.array([row.shares for row in rows.collect()])
    found = intervals.repeats(np.array(keys), 6, 7)
    assert ((found == 0) == (shares < np.exp(-1))).all() and ((found <= 1) == (shares < 2 * np.exp(-1))).all()
