"""Jobs without one fixed SQL answer: brute-force versions, error bounds,
idempotent writes and restarts."""

from __future__ import annotations

import math
import pathlib
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pairscore.operators.joins import is_small, sieve
from pairscore.plans import judgments, reports, requests, resume, sketches, sql, stages
from pairscore.plans.updates import (merge_records, publish_decades, read_published,
                                     refresh_collocations_after_merge)
from pairscore.sources.stages import committed_folders, new_run_dir
from pairscore.sources.tables import read_table
from pairscore.streaming import updates as live
from tests.conftest import assert_same_rows, data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def colloc(spark):
    return [tuple(r) for r in stages.extract_collocations(spark, data_dir(SF)).collect()]


@pytest.fixture(scope="module")
def scored(spark):
    return {(r.decade, r.w1, r.w2): r for r in stages.npmi_stage(spark, data_dir(SF)).collect()}


def test_run_requests_match_one_run_each(spark, duck):
    got = requests.run_requested_collocations(spark, data_dir(SF))
    checked = duck(sql.VALIDATE_RUN_REQUESTS, SF)
    limits = {r[0]: r[1:] for r in duck(
        "SELECT run_id, first_year, last_year, sample_fraction FROM run_requests", SF)}
    want = []
    for run_id, lo, rel, status, _ in checked:
        first, last, frac = limits[run_id]
        if status == "accepted" and (frac is None or frac == 1):
            want += [(run_id, *r) for r in duck(sql.collocations_for_request(lo, rel, first, last), SF)]
    assert_same_rows(got, want)


def test_multiword_chains_brute_force(spark, colloc):
    onward = defaultdict(list)
    for d, a, b, s in colloc:
        onward[d, a].append((-round(s, 9), b, s))
    want = []
    for d, a, b, s in colloc:
        words, score, others, complete = [a, b], s, 0, False
        while not complete:
            found = sorted(onward.get((d, words[-1]), []))
            if not found or found[0][1] in words:
                complete = True
            else:
                words.append(found[0][1])
                score, others = min(score, found[0][2]), others + len(found) - 1
        if len(words) > 2:
            want.append((d, " ".join(words), len(words), score, others, complete))
    assert_same_rows(reports.multiword_chains(spark, data_dir(SF)), want)


def test_chains_go_on_end_on_loops_and_count_what_they_pass_over(spark):
    links = [("a", "b", 0.9), ("b", "c", 0.8), ("c", "d", 0.7), ("x", "b", 0.6), ("b", "z", 0.5),
             ("p", "q", 0.9), ("q", "p", 0.9), ("o", "p", 0.9)]
    table = spark.createDataFrame([(1990, *link) for link in links],
                                  "decade INT, w1 STRING, w2 STRING, npmi DOUBLE")
    rows = reports.extend_chains(table, new_run_dir(spark, "chains")).collect()
    assert {r.words: (r.n_others, r.complete) for r in rows} == {
        "a b c d": (1, True), "x b c d": (1, True), "b c d": (0, True), "o p q": (0, True)}
    cut = reports.extend_chains(table, new_run_dir(spark, "chains"), max_words=3).collect()
    assert {r.words: r.complete for r in cut} == {
        "a b c": False, "x b c": False, "b c d": True, "o p q": True}
    long = spark.createDataFrame([(1990, f"w{i}", f"w{i + 1}", 0.9) for i in range(11)], table.schema)
    whole = reports.extend_chains(long, new_run_dir(spark, "chains")).collect()
    assert max((r.n_words, r.complete) for r in whole) == (12, True)
    assert all(r.complete for r in whole)


def test_an_emptied_decade_loses_its_published_rows(spark):
    path = new_run_dir(spark, "published") + "/collocations"
    schema = "decade INT, w1 STRING, w2 STRING, npmi DOUBLE"
    first = spark.createDataFrame([(1980, "a", "b", 0.9), (1990, "c", "d", 0.8)], schema)
    publish_decades(first, path)
    publish_decades(first.limit(0), path, spark.createDataFrame([(1990,)], "decade INT"))
    assert [tuple(r) for r in read_published(spark, path).collect()] == [(1980, "a", "b", 0.9)]


def test_a_refresh_scores_only_the_decades_that_updates_touch(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("gram_lines", "stop_words", "gram_updates"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "gram_updates":
            table = table.where(F.col("value").rlike("^[^\t]*\t199[0-9]\t"))
            assert not table.isEmpty()
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    want = refresh_collocations_after_merge(spark, str(tmp_path)).where("decade = 1990").collect()
    stored = new_run_dir(spark, "published") + "/collocations"
    # Rows that no run would select show which decades were replaced.
    publish_decades(spark.createDataFrame(
        [(1980, "not", "scored", 0.1), (1990, "not", "scored", 0.1)],
        "decade INT, w1 STRING, w2 STRING, npmi DOUBLE"), stored)
    got = refresh_collocations_after_merge(spark, str(tmp_path), stored).collect()
    assert want and sorted(got) == sorted([(1980, "not", "scored", 0.1), *want])


def test_every_later_stage_reads_back_and_can_be_resumed(spark):
    run = stages.corpus_run(spark, data_dir("sf0.001"))
    run.write_text_stages()
    folder = f"{run.work_dir}/text"
    for got, want in (
            (resume.read_left_information(spark, f"{folder}/left_info"), run.left_information),
            (resume.read_scores(spark, f"{folder}/scored"), run.scored),
            (resume.read_score_sums(spark, f"{folder}/score_sums"), run.score_sum_stage)):
        assert not got.isEmpty()
        assert_same_rows(got, [tuple(r) for r in want.select(got.columns).collect()])
    resumed = resume.collocations_from_scores(resume.read_scores(spark, f"{folder}/scored"))
    assert_same_rows(resumed, [tuple(r) for r in run.collocations().collect()])


def test_long_words_are_too_large_to_broadcast(spark):
    words = spark.createDataFrame([("a" * 100,), (None,)], "word STRING")
    assert is_small(words) and is_small(words.limit(0))
    assert not is_small(words, max_bytes=100) and not is_small(words, max_rows=1)


def test_publishing_nothing_reads_back_as_nothing(spark):
    path = new_run_dir(spark, "published") + "/collocations"
    publish_decades(spark.createDataFrame([], "decade INT, w1 STRING, w2 STRING, npmi DOUBLE"), path)
    assert read_published(spark, path).collect() == []


def test_word_clusters_brute_force(spark, colloc):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a, b, _ in colloc:
        for w in ((d, a), (d, b)):
            parent.setdefault(w, w)
        ra, rb = find((d, a)), find((d, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = []
    for nodes in members.values():
        smallest = min(w for _, w in nodes)
        want += [(d, w, smallest, len(nodes)) for d, w in nodes]
    assert_same_rows(sketches.collocation_word_clusters(spark, data_dir(SF)), want)


def test_learned_threshold_brute_force(spark, duck, scored):
    verdicts = duck(r"""
        SELECT decade, regexp_replace(w1, '^\s+|\s+$', '', 'g') AS w1,
               regexp_replace(w2, '^\s+|\s+$', '', 'g') AS w2,
               arg_max(verdict, (judged_at, judgment_id)) AS verdict
        FROM pair_judgments WHERE verdict IS NOT NULL GROUP BY ALL""", SF)
    train = defaultdict(list)
    for d, a, b, v in verdicts:
        r = scored.get((d, a, b))
        if r is not None and r.npmi is not None:
            perfect = r.c12 > 0 and r.c12 == r.c1 == r.c2
            train[d].append((round(r.npmi, 9), perfect, v == "good"))
    want = []
    for d, rows in train.items():
        best = None
        for t in sorted({s for s, _, _ in rows} | {2.0}):
            correct = sum((s >= t and not p) == g for s, p, g in rows)
            if best is None or correct > best[1]:
                best = (t, correct)
        want.append((d, best[0], len(rows), best[1] / len(rows)))
    assert_same_rows(judgments.learned_threshold_per_decade(spark, data_dir(SF)), want)


def test_literal_selection_brute_force(spark):
    rel = stages.corpus_run(spark, data_dir(SF)).relative.collect()
    want = [(r.decade, r.w1, r.w2, r.npmi) for r in rel if r.npmi is not None and r.npmi < 1
            and (r.npmi >= 0.5 or (r.rel_npmi is not None and r.rel_npmi >= 0.2))]
    assert_same_rows(reports.literal_float_selection(spark, data_dir(SF)), want)


def test_approx_distinct_within_five_percent(spark):
    exact = {r.decade: r.n for r in stages.corpus_run(spark, data_dir(SF)).pairs
             .groupBy("decade").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.decade: r.approx_pairs for r in
           sketches.approx_distinct_pairs_per_decade(spark, data_dir(SF)).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, scored):
    by_decade = defaultdict(list)
    for (d, _, _), r in scored.items():
        if r.npmi is not None:
            by_decade[d].append(r.npmi)
    got = {r.decade: r for r in sketches.approx_npmi_quantiles(spark, data_dir(SF)).collect()}
    assert got.keys() == by_decade.keys()
    for d, values in by_decade.items():
        values.sort()
        m = len(values)
        for p, v in ((0.5, got[d].q50), (0.9, got[d].q90), (0.99, got[d].q99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * m)) for k in ranks) <= 0.01 * m


def test_frequent_pairs_bounds(spark):
    run = stages.corpus_run(spark, data_dir(SF))
    n = {r.decade: r.n for r in run.totals.collect()}
    counts = {(r.decade, r.w1, r.w2): r.c12 for r in run.pairs.collect()}
    got = {(r.decade, r.w1, r.w2): r.est_c12 for r in
           sketches.frequent_pairs_sketch(spark, data_dir(SF)).collect()}
    for key, c in counts.items():
        if c >= 0.001 * n[key[0]]:
            assert key in got
    for key, est in got.items():
        c = counts[key]
        assert c >= 0.0005 * n[key[0]] and c <= est <= c + 0.0005 * n[key[0]]


def test_sample_law_and_repeatability(spark):
    a = sketches.sample_gram_records(spark, data_dir(SF)).collect()
    b = sketches.sample_gram_records(spark, data_dir(SF)).collect()
    n = spark.read.parquet(f"{data_dir(SF)}/gram_lines.parquet").count()
    assert sorted(a) == sorted(b)
    assert len({r.rec_key for r in a}) == len(a)
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n)


def test_stage_volumes_count_the_relations(spark, duck):
    vol = {r.stage: r.n_rows for r in stages.stage_volume_report(spark, data_dir(SF)).collect()}
    assert vol["input_lines"] == duck("SELECT count(*) FROM gram_lines", SF)[0][0]
    assert vol["kept_records"] == len(duck(sql.KEPT_RECORDS, SF))
    assert vol["pairs"] + vol["totals"] == len(duck(sql.PAIR_COUNT_STAGE, SF))
    assert vol["scored"] == len(duck(sql.NPMI_STAGE, SF))
    assert vol["collocations"] == len(duck(sql.COLLOCATIONS, SF))


def test_pair_counts_rewrite_is_not_doubled(spark):
    target = new_run_dir(spark, "by-decade") + "/pairs"
    first = stages.write_pair_counts_by_decade(spark, data_dir("sf0.001"), target).count()
    second = stages.write_pair_counts_by_decade(spark, data_dir("sf0.001"), target).count()
    assert first == second > 0


def test_update_stream_restart_counts_once(spark):
    work = new_run_dir(spark, "restart")
    first = live.stream_update_pair_counts(spark, data_dir("sf0.001"), work).collect()
    again = live.stream_update_pair_counts(spark, data_dir("sf0.001"), work).collect()
    assert sorted(first) == sorted(again)
    dd = new_run_dir(spark, "restart-dedupe")
    n1 = live.dedupe_update_deliveries(spark, data_dir("sf0.001"), dd).count()
    n2 = live.dedupe_update_deliveries(spark, data_dir("sf0.001"), dd).count()
    assert n1 == n2 > 0


def test_streaming_refresh_equals_batch_refresh(spark):
    work = new_run_dir(spark, "live-restart")
    a = live.stream_collocations_with_updates(spark, data_dir("sf0.001"), work_dir=work).collect()
    b = refresh_collocations_after_merge(spark, data_dir("sf0.001")).collect()
    assert sorted(a) == sorted(b)
    again = live.stream_collocations_with_updates(spark, data_dir("sf0.001"), work_dir=work)
    assert sorted(again.collect()) == sorted(b)


def test_classifier_rates_every_scored_pair(spark, scored):
    rated = judgments.collocation_classifier(spark, data_dir(SF)).collect()
    assert len(rated) == sum(1 for r in scored.values() if r.npmi is not None)
    assert all(0.0 <= r.probability <= 1.0 for r in rated)


def test_classifier_held_out_accuracy(spark):
    from pairscore.sources.tables import read_table
    run = stages.corpus_run(spark, data_dir("sf0.1"))
    features = judgments.classifier_features(run)
    verdicts = judgments.latest_verdicts(read_table(spark, data_dir("sf0.1"), "pair_judgments"))
    labelled = verdicts.join(features.select("decade", "w1", "w2"), ["decade", "w1", "w2"])
    fold = F.pmod(F.xxhash64("decade", "w1", "w2"), F.lit(10)) < 7
    model = judgments.train_classifier(features, labelled.where(fold))
    held_out = labelled.where(~fold)
    rated = judgments.rate_pairs(model, features).join(held_out, ["decade", "w1", "w2"]).collect()
    assert len(rated) >= 40
    correct = sum(r.likely_collocation == (r.verdict == "good") for r in rated)
    good = sum(r.verdict == "good" for r in rated)
    majority = max(good, len(rated) - good)
    assert correct >= majority


def test_requested_runs_are_measured_on_the_judged_pairs_of_their_years(spark):
    from pairscore.sources.tables import read_table
    sf = data_dir(SF)
    verdicts = {(r.decade, r.w1, r.w2): r.verdict for r in judgments.latest_verdicts(
        read_table(spark, sf, "pair_judgments")).collect()}
    seen = {(r.year, r.w1, r.w2) for r in stages.kept_bigram_records(spark, sf).collect()}
    picked = {}
    for r in requests.run_requested_collocations(spark, sf).collect():
        picked.setdefault(r.run_id, set()).add((r.decade, r.w1, r.w2))
    want = {}
    for run in requests.runnable_requests(read_table(spark, sf, "run_requests")).collect():
        first = -1 if run.first_year is None else run.first_year
        last = 9999 if run.last_year is None else run.last_year
        pairs = {(y // 10 * 10, a, b) for y, a, b in seen if first <= y <= last} & verdicts.keys()
        chosen = pairs & picked.get(run.run_id, set())
        good, bad, good_in, bad_in = (sum(verdicts[p] == v for p in some)
                                      for some in (pairs, chosen) for v in ("good", "bad"))
        want[run.run_id] = (good, bad, good_in, bad_in, good_in / (good_in + bad_in) if chosen else None,
                            good_in / good if good else None)
    got = {r[0]: tuple(r)[1:] for r in judgments.requested_run_quality(spark, sf).collect()}
    assert got == want and any(w[2] for w in want.values())


def test_run_quality_lists_no_collocations_of_whole_runs(spark, monkeypatch):
    work = new_run_dir(spark, "test-quality")
    monkeypatch.setattr(judgments, "new_run_dir", lambda spark, tag: work)
    monkeypatch.setattr(requests, "new_run_dir", lambda spark, tag: work)
    assert judgments.requested_run_quality(spark, data_dir("sf0.001")).count() > 0
    folder = pathlib.Path(work.removeprefix("file:"))
    assert list(folder.rglob("scored")) and not list(folder.rglob("run_id=*"))


@pytest.fixture
def feed_in_files(spark, tmp_path):
    """The small tables with the update feed in twelve files."""
    updates = read_table(spark, data_dir("sf0.001"), "gram_updates")
    updates.repartition(12).write.parquet(f"{tmp_path}/gram_updates.parquet")
    read_table(spark, data_dir("sf0.001"), "stop_words").write.parquet(f"{tmp_path}/stop_words.parquet")
    return str(tmp_path)


def test_ended_chains_are_written_once(spark):
    table = spark.createDataFrame([(1900, *pair, 0.5) for pair in ("ab", "bc", "cd", "de", "xy", "yz")],
                                  "decade int, w1 string, w2 string, npmi double")
    work = new_run_dir(spark, "chains")
    chains = reports.extend_chains(table, work).count()
    written = spark.read.parquet(f"{work}/chains*")
    assert written.where("complete").count() == chains == 4


def test_daily_arrivals_take_many_small_files_in_one_batch(spark, feed_in_files):
    work = new_run_dir(spark, "test-arrivals")
    got = live.daily_update_arrivals(spark, feed_in_files, work).collect()
    assert sorted(got) == sorted(live.daily_update_arrivals(spark, data_dir("sf0.001")).collect())
    for log in ("rows", "updates"):
        assert len(committed_folders(spark, f"{work}/{log}/_batch=*/version=*")) == 1


def test_streamed_pair_counts_take_many_small_files_in_one_batch(spark, feed_in_files):
    work = new_run_dir(spark, "test-pair-counts")
    got = live.stream_update_pair_counts(spark, feed_in_files, work).collect()
    assert sorted(got) == sorted(live.stream_update_pair_counts(spark, data_dir("sf0.001")).collect())
    assert len(committed_folders(spark, f"{work}/counts/_batch=*/version=*")) == 1


def test_deduped_feed_takes_many_small_files_in_one_batch(spark, feed_in_files):
    work = new_run_dir(spark, "test-dedupe")
    got = live.dedupe_update_deliveries(spark, feed_in_files, work)
    assert got.count() == live.dedupe_update_deliveries(spark, data_dir("sf0.001")).count()
    batches = spark.read.text(f"{work}/checkpoint/commits", pathGlobFilter="[0-9]*")
    assert batches.select(F.input_file_name()).distinct().count() == 1


@pytest.mark.parametrize("job, total", [
    (live.dedupe_update_deliveries, None), (live.stream_update_pair_counts, "n_updates"),
    (live.daily_update_arrivals, "n_updates")])
def test_updates_redelivered_in_a_later_batch_count_once(spark, tmp_path, job, total):
    # The updates are made up for the test.
    row = "{0} update_id, TIMESTAMP'2026-03-02' scanned_at, TIMESTAMP'2026-03-03' arrived_at, 'kor vel\t1987\t{0}\t1\t1' value"
    spark.createDataFrame([("the", "default")], "word string, list_name string").write.parquet(
        f"{tmp_path}/stop_words.parquet")
    work = new_run_dir(spark, "test-redelivered")
    for ids, expected in (((1, 2, 2), 2), ((2, 3, 4), 4)):
        for n in ids:
            spark.sql(f"SELECT {row.format(n)}").write.mode("append").parquet(f"{tmp_path}/gram_updates.parquet")
        got = job(spark, str(tmp_path), work).collect()
        assert (sum(r[total] for r in got) if total else len(got)) == expected
    # Operator state would report on all its partitions from every task.
    assert not (pathlib.Path(work.removeprefix("file:")) / "checkpoint" / "state").exists()


def test_runs_that_take_a_decade_whole_share_its_counts(spark):
    kept = spark.createDataFrame([(1990, 1993, "kor", "vel", 5), (1990, 1997, "kor", "dun", 3)],
                                 "decade int, year int, w1 string, w2 string, match_count bigint")
    runs = [Row(run_id=n, min_npmi=-1.0, rel_min_npmi=-1.0, first_year=first, last_year=last)
            for n, (first, last) in enumerate([(None, None), (1950, 2000), (1995, None)])]
    work = new_run_dir(spark, "test-shared")
    requests._runs_over(kept, requests.distinct_limits(runs), runs, work).collect()
    # Two pairs and a total of the whole decade, one pair and a total from 1995 on.
    assert spark.read.parquet(f"{work}/counts").count() == 5


def test_updates_meet_the_records_in_one_shuffle(spark):
    base = spark.createDataFrame([("kor vel", 1987, 3), ("kor vel", 1987, 4), ("kor vel", 1988, 1)],
                                 "ngram string, year int, match_count bigint")
    updates = spark.sql("SELECT 1 update_id, now() arrived_at, 'kor vel' ngram, 1988 year, 9L match_count")
    merged = merge_records(base, updates)
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [("kor vel", 1987, 7, "base"), ("kor vel", 1988, 9, "update")]


def test_published_decades_are_read_without_a_shuffle_of_their_rows(spark):
    path = f"{new_run_dir(spark, 'test-published')}/collocations"
    rows = spark.createDataFrame([(1980, "kor", "vel", 0.5), (1990, "kor", "dun", 0.6)],
                                 "decade int, w1 string, w2 string, npmi double")
    publish_decades(rows, path)
    publish_decades(rows.where("decade < 0"), path, rows.where("decade = 1980").select("decade"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, -1)
    try:
        published = read_published(spark, path)
        assert "SortMergeJoin" not in published._jdf.queryExecution().executedPlan().toString()
        assert [r.decade for r in published.collect()] == [1990]
    finally:
        spark.conf.unset(limit)


def test_live_collocations_store_only_records_that_can_count(spark, tmp_path):
    # Corpus lines and updates are made up for the test.
    lines = [(n, f"{ngram}\t1987\t3\t1\t1") for n, ngram in enumerate(["kor vel", "kor dun", "the vel", "kor 12"])]
    spark.createDataFrame(lines, "rec_key long, value string").write.parquet(f"{tmp_path}/gram_lines.parquet")
    spark.createDataFrame([("the", "default")], "word string, list_name string").write.parquet(
        f"{tmp_path}/stop_words.parquet")
    spark.sql("SELECT 1L update_id, TIMESTAMP'2026-03-02' scanned_at, TIMESTAMP'2026-03-03' arrived_at, "
              "'the dun\t1987\t9\t1\t1' value").write.parquet(f"{tmp_path}/gram_updates.parquet")
    work = new_run_dir(spark, "test-live")
    live.stream_collocations_with_updates(spark, str(tmp_path), -1.0, work_dir=work).collect()
    stored = spark.read.parquet(*committed_folders(spark, f"{work}/base_records/version=*"))
    assert sorted(r.ngram for r in stored.collect()) == ["kor dun", "kor vel"]
    # The decades that the batch touches are found once and kept.
    touched = spark.read.parquet(*committed_folders(spark, f"{work}/touched-*"))
    assert touched.columns == ["decade"] and touched.count() == touched.distinct().count() > 0


def test_sieve_keeps_every_partner_and_few_others(spark):
    rows = spark.range(40_000).select((F.col("id") % 7).cast("string").alias("group"), F.col("id").cast("string").alias("w"))
    wanted = rows.where("w % 10 = 0")
    passed = sieve(rows, wanted, ["group", "w"])
    assert passed.columns == rows.columns
    assert passed.join(wanted, ["group", "w"], "left_semi").count() == 4_000 <= passed.count() < 7_000


def test_words_are_numbered_in_binary_order(spark):
    edges = spark.createDataFrame([(1900, "b", "a"), (1900, "Z", "b"), (1890, "c", "a")],
                                  "decade int, w1 string, w2 string")
    found = sketches.numbered_words(edges, f"{new_run_dir(spark, 'test-numbers')}/words").orderBy("id").collect()
    assert [(r.decade, r.word) for r in found] == [(1890, "a"), (1890, "c"), (1900, "Z"), (1900, "a"), (1900, "b")]
