"""Small hand-built inputs with known answers, laws and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pairscore.functions import parsing
from pairscore.operators import records
from pairscore.operators.sampling import sample_records
from pairscore.plans.reports import number_within_groups
from pairscore.plans.resume import read_stage
from pairscore.plans.run import CollocationRun, find_collocations
from pairscore.plans.sketches import connected_words
from pairscore.sources import text
from pairscore.sources.stages import new_run_dir

T = "\t"

# Made-up corpus lines: the first 13 are kept, the rest must change nothing.
KEPT_LINES = [
    "red wine\t1990\t5\t1\t1", "red wine\t1999\t3\t1\t1", "red car\t1991\t2\t1\t1",
    "fast car\t1992\t3\t1\t1", "fast car\t1992\t3\t1\t1", "white wine\t1993\t1\t1\t1\textra",
    "Red wine\t1994\t1\t1\t1", "hocus pocus\t1995\t2\tx\ty", "solo pair\t2000\t5\t1\t1",
    "cold tea\t2010\t1\t1\t1", "cold beer\t2011\t4\t1\t1", "hot tea\t2012\t4\t1\t1",
    "hot beer\t2019\t1\t1\t1",
]
DROPPED_LINES = [
    "red wine\t1990\t9\t1", "red wine\t1990\t9\t\t", "wine\t1990\t9\t1\t1",
    "dry red wine\t1990\t9\t1\t1", "red  wine\t1990\t9\t1\t1", "route 66\t1990\t9\t1\t1",
    "café noir\t1990\t9\t1\t1", "king's road\t1990\t9\t1\t1", "The wine\t1990\t9\t1\t1",
    "solar system\t1990\t9\t1\t1", "red wine\t19x0\t9\t1\t1", "red wine\t1990\tlots\t1\t1",
    "red wine\t 1990\t9\t1\t1", "red wine\t1990\t-9\t1\t1", "red wine\t1990\t2.5\t1\t1",
    "red wine\t1990\t1.2E3\t1\t1", "", " red wine\t1990\t9\t1\t1",
]
STOPS = ["the", "system", " The ", "SYSTEM"]


def lines_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "rec_key BIGINT, value STRING")


def stops_df(spark, words=STOPS, list_name="default"):
    return spark.createDataFrame([(w, list_name) for w in words], "word STRING, list_name STRING")


def scored_rows(spark, values, stops=STOPS):
    run = CollocationRun(records.kept_records(lines_df(spark, values),
                                              records.stop_word_set(stops_df(spark, stops))))
    return run, {(r.decade, r.w1, r.w2): r for r in run.relative.collect()}


def test_main_fixture_scores(spark):
    run, rows = scored_rows(spark, KEPT_LINES)
    expected = {
        (1990, "red", "car"): (2, 10, 8, 20, -0.301030),
        (1990, "Red", "wine"): (1, 1, 10, 20, 0.231378),
        (1990, "white", "wine"): (1, 1, 10, 20, 0.231378),
        (1990, "red", "wine"): (8, 10, 10, 20, 0.512942),
        (1990, "fast", "car"): (6, 6, 8, 20, 0.761056),
        (1990, "hocus", "pocus"): (2, 2, 2, 20, 1.0),
        (2010, "cold", "tea"): (1, 5, 5, 10, -0.397940),
        (2010, "cold", "beer"): (4, 5, 5, 10, 0.512942),
    }
    for key, (c12, c1, c2, n, npmi) in expected.items():
        r = rows[key]
        assert (r.c12, r.c1, r.c2, r.n) == (c12, c1, c2, n)
        assert r.npmi == pytest.approx(npmi, abs=1e-6)
    assert rows[(2000, "solo", "pair")].npmi is None
    assert rows[(1990, "red", "wine")].npmi_sum == pytest.approx(2.435724, abs=1e-6)
    assert rows[(2010, "cold", "tea")].rel_npmi == pytest.approx(-1.730150, abs=1e-6)


@pytest.mark.parametrize("lo,rel,expected", [
    (0.5, 0.2, {"red wine", "fast car", "cold beer", "hot tea"}),
    (0.7, 9.0, {"fast car"}),
    (0.9, 0.3, {"fast car", "cold beer", "hot tea"}),
    (0.7, 1.0, {"fast car", "cold beer", "hot tea"}),
])
def test_thresholds_are_alternatives(spark, lo, rel, expected):
    run, _ = scored_rows(spark, KEPT_LINES)
    got = {f"{r.w1} {r.w2}" for r in run.collocations(lo, rel).collect()}
    assert got == expected


def test_dropped_lines_change_nothing(spark):
    run_a, a = scored_rows(spark, KEPT_LINES)
    run_b, b = scored_rows(spark, KEPT_LINES + DROPPED_LINES)
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k].c12, a[k].n, a[k].npmi) == (b[k].c12, b[k].n, b[k].npmi)


def test_quarantine_reasons(spark):
    q = {r.value: r.reason for r in records.quarantine_lines(
        lines_df(spark, DROPPED_LINES)).collect()}
    assert q["red wine\t1990\t9\t1"] == "too_few_fields"
    assert q["red wine\t1990\t9\t\t"] == "too_few_fields"
    assert q["red wine\t19x0\t9\t1\t1"] == "bad_year"
    assert q["red wine\t 1990\t9\t1\t1"] == "bad_year"
    assert q["red wine\t1990\tlots\t1\t1"] == "bad_count"
    assert q["red wine\t1990\t2.5\t1\t1"] == "bad_count"
    assert q[""] == "too_few_fields"
    assert "The wine\t1990\t9\t1\t1" not in q


def test_strict_mode_fails_on_bad_count(spark):
    df = records.parse_records(lines_df(spark, ["red wine\t1990\tlots\t1\t1"]), on_error="fail")
    with pytest.raises(Exception):
        df.collect()


def test_rounding_leak_is_not_selected(spark):
    run, rows = scored_rows(spark, ["hocus pocus\t1990\t2\t1\t1", "hurdy gurdy\t1990\t4\t1\t1"])
    assert run.collocations().count() == 0
    literal = {(r.w1, r.w2) for r in run.selected(literal=True).collect()}
    assert all(rows[(1990, w1, w2)].npmi < 1 for (w1, w2) in literal)


def test_zero_count_scores_null(spark):
    _, rows = scored_rows(spark, KEPT_LINES + ["odd duck\t1990\t0\t1\t1"])
    assert rows[(1990, "odd", "duck")].npmi is None
    assert rows[(1990, "red", "wine")].npmi_sum == pytest.approx(2.435724, abs=1e-6)


def test_negative_sum_selects_unequal_pairs(spark):
    words = ["x", "y", "z"]
    lines = [f"{a} {b}\t1990\t{4 if a == b else 1}\t1\t1" for a in words for b in words]
    run, rows = scored_rows(spark, lines)
    assert next(iter(rows.values())).npmi_sum == pytest.approx(-0.0563, abs=1e-4)
    got = {(r.w1, r.w2) for r in run.collocations().collect()}
    assert got == {(a, b) for a in words for b in words if a != b}


def test_decades_are_isolated(spark):
    _, rows = scored_rows(spark, ["aa p\t1990\t1\t1\t1", "mm q\t1990\t2\t1\t1",
                                  "mm p\t2000\t3\t1\t1", "zz q\t2000\t4\t1\t1"])
    assert rows[(1990, "mm", "q")].c1 == 2
    assert rows[(2000, "mm", "p")].c1 == 3


def test_scaling_counts_keeps_npmi(spark):
    _, a = scored_rows(spark, KEPT_LINES)
    scaled = []
    for line in KEPT_LINES:
        f = line.split(T)
        f[2] = str(int(f[2]) * 7)
        scaled.append(T.join(f))
    _, b = scored_rows(spark, scaled)
    for k in a:
        if a[k].npmi is not None:
            assert b[k].npmi == pytest.approx(a[k].npmi, abs=1e-12)


def test_known_scores(spark):
    # Known NPMI values of five 1520s pairs, with counts that reproduce them.
    cases = [((2, 2, 3, 3257), 0.9451734448055075), ((3, 3, 4, 3257), 0.9588434692170168),
             ((4, 4, 5, 3257), 0.9667062597585886), ((14, 14, 15, 3257), 0.9873396064183279),
             ((1, 57, 1, 3257), 0.5001520214388131)]
    from pairscore.functions import scoring as S
    df = spark.createDataFrame([c for c, _ in cases], "c12 BIGINT, c1 BIGINT, c2 BIGINT, n BIGINT")
    got = [r[0] for r in df.select(S.npmi(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))).collect()]
    for g, (_, want) in zip(got, cases):
        assert g == pytest.approx(want, abs=1e-12)


def test_collocation_text_round_trip(spark):
    run, _ = scored_rows(spark, KEPT_LINES)
    colloc = run.collocations()
    path = new_run_dir(spark, "text-test")
    text.write_lines(text.collocation_lines(colloc), path)
    back = spark.read.text(path).collect()
    parsed = set()
    for row in back:
        key, score = row.value.split(T)
        decade, w1, w2 = key.split(" ")
        parsed.add((int(decade), w1, w2, float(score)))
    assert parsed == {(r.decade, r.w1, r.w2, r.npmi) for r in colloc.collect()}


def test_count_stage_text_reads_back(spark):
    run, _ = scored_rows(spark, KEPT_LINES)
    lines = text.count_stage_lines(run.count_stage).withColumnRenamed("line", "value")
    staged = lines.select(F.lit("out1/part-r-00000").alias("file_path"),
                          F.monotonically_increasing_id().alias("line_no"), "value")
    back = read_stage(staged).collect()
    pairs = {(r.decade, r.w1, r.w2): r["count"] for r in back if not r.is_total}
    totals = {r.decade: r["count"] for r in back if r.is_total}
    assert pairs == {(r.decade, r.w1, r.w2): r.c12 for r in run.pairs.collect()}
    assert totals == {r.decade: r.n for r in run.totals.collect()}


def test_stage_reader_skips_attempts_and_cut_lines(spark):
    rows = [("out1/part-r-00000", 1, "1990 red wine\t8.0"),
            ("out1/part-r-00000", 2, "1990 * N\t4.0880948E7"),
            ("out1/part-r-00000", 3, "1990 red win"),
            ("out1/part-r-00000", 4, "1990 red car\t2.5"),
            ("out1/_temporary/0/part-r-00000", 1, "1990 red wine\t8.0")]
    df = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, value STRING")
    got = sorted((r.line_no, r.w1, r["count"], r.is_total) for r in read_stage(df).collect())
    assert got == [(1, "red", 8, False), (2, None, 40880948, True)]


def test_sorted_numbering_matches_plain_row_number(spark):
    rows = [(d, f"w{i % 7}", f"v{i}", round(((i * 37) % 200) / 100 - 1, 3)) for d in (1, 2)
            for i in range(300)]
    df = spark.createDataFrame(rows, "decade INT, w1 STRING, w2 STRING, npmi DOUBLE")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        numbered = number_within_groups(df.repartition(7), "decade", "npmi")
        got = {(r.decade, r.w1, r.w2): r.pos for r in numbered.collect()}
        sorted_parts = spark.read.parquet(
            numbered.inputFiles()[0].rsplit("/", 1)[0]).select("_part").distinct().count()
    finally:
        spark.conf.unset(key)
    assert sorted_parts > 1
    for d in (1, 2):
        ordered = sorted((r for r in rows if r[0] == d), key=lambda r: (round(r[3], 9), r[1], r[2]))
        for pos, r in enumerate(ordered, start=1):
            assert got[(r[0], r[1], r[2])] == pos


def test_connected_words_matches_brute_force(spark):
    edges = [(1, "a", "b"), (1, "b", "c"), (1, "x", "y"), (1, "d", "c"), (2, "a", "z"),
             (2, "q", "a"), (1, "e", "e")]
    df = spark.createDataFrame(edges, "decade INT, w1 STRING, w2 STRING")
    got = {(r.decade, r.word): r.cluster for r in
           connected_words(df, new_run_dir(spark, "cc-test")).collect()}
    assert got == {(1, "a"): "a", (1, "b"): "a", (1, "c"): "a", (1, "d"): "a",
                   (1, "x"): "x", (1, "y"): "x", (1, "e"): "e",
                   (2, "a"): "a", (2, "z"): "a", (2, "q"): "a"}


def test_sampling_is_repeatable_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "rec_key").withColumn("value", F.lit("x"))
    a = {r.rec_key for r in sample_records(df, 0.05, 7).collect()}
    b = {r.rec_key for r in sample_records(df.repartition(5), 0.05, 7).collect()}
    assert a == b
    n = 20000
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n)


def test_thresholds_checked_before_reading(spark):
    lines = lines_df(spark, KEPT_LINES)
    with pytest.raises(ValueError):
        find_collocations(lines, stops_df(spark), float("nan"), 0.2)
    with pytest.raises(TypeError):
        find_collocations(lines, stops_df(spark), "0.5", 0.2)


def test_stop_words_normalized(spark):
    got = {(r.list_name, r.word) for r in records.normalize_stop_words(
        stops_df(spark, ["The", " the ", "", "  ", "SYSTEM"])).collect()}
    assert got == {("default", "the"), ("default", "system")}


def test_sequence_file_round_trip(spark):
    from pairscore.sources.tables import read_sequence_lines
    path = new_run_dir(spark, "seq-test") + "/lines"
    rows = [((1 << 40) + i, line) for i, line in enumerate(KEPT_LINES + DROPPED_LINES)]
    spark.sparkContext.parallelize(rows, 3).saveAsSequenceFile(path)
    back = read_sequence_lines(spark, path)
    assert [f.name for f in back.schema.fields] == ["rec_key", "value"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert "Python" not in plan_text(back)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_named_filters(spark):
    from pairscore.operators.select import (above_min_npmi, above_rel_npmi, drop_perfect_pairs,
                                            filter_years)
    run, rows = scored_rows(spark, KEPT_LINES)
    assert {(r.w1, r.w2) for r in drop_perfect_pairs(run.scored).collect()} == {
        (k[1], k[2]) for k, r in rows.items() if not (r.c12 == r.c1 == r.c2)}
    assert {(r.w1, r.w2) for r in above_min_npmi(run.scored, 0.7).collect()} == {
        ("fast", "car"), ("hocus", "pocus")}
    assert {(r.w1, r.w2) for r in above_rel_npmi(run.relative, 2.0).collect()} == {
        ("cold", "beer"), ("hot", "tea")}
    years = {r.year for r in filter_years(records.parse_records(lines_df(spark, KEPT_LINES)),
                                          1992, 2000).collect()}
    assert years == {1992, 1993, 1994, 1995, 1999, 2000}


def test_connected_words_on_a_long_chain(spark):
    # A path of 80 words whose labels are out of order along the path, plus a triangle.
    words = [f"w{(i * 37) % 80:02d}" for i in range(80)]
    edges = [(1, a, b) for a, b in zip(words, words[1:])]
    edges += [(1, "ta", "tb"), (1, "tb", "tc"), (1, "tc", "ta")]
    df = spark.createDataFrame(edges, "decade INT, w1 STRING, w2 STRING")
    got = {r.word: r.cluster for r in connected_words(df, new_run_dir(spark, "chain")).collect()}
    assert got == {**{w: "w00" for w in words}, "ta": "ta", "tb": "ta", "tc": "ta"}


def test_rewriting_some_decades_replaces_only_those(spark):
    from pairscore.plans.stages import read_pair_counts, write_pair_counts
    path = new_run_dir(spark, "pair-versions") + "/pairs"
    first = spark.createDataFrame([(1990, "red", "wine", 8), (2000, "hot", "tea", 4)],
                                  "decade INT, w1 STRING, w2 STRING, c12 BIGINT")
    write_pair_counts(first, path)
    write_pair_counts(spark.createDataFrame([(1990, "red", "wine", 9), (1990, "red", "car", 2)],
                                            "decade INT, w1 STRING, w2 STRING, c12 BIGINT"), path)
    got = sorted((r.decade, r.w1, r.w2, r.c12) for r in read_pair_counts(spark, path).collect())
    assert got == [(1990, "red", "car", 2), (1990, "red", "wine", 9), (2000, "hot", "tea", 4)]


@pytest.mark.parametrize("text, value", [
    ("8", 8), ("8.0", 8), ("4.0880948E7", 40880948), ("100E-2", 1), ("0.000", 0), ("0E-5", 0),
    ("1.0000001", None), ("1E-7", None), ("1E-19", None), ("2.5", None), ("15E-1", None),
    ("1.00000000000000000000000001", None), ("-3", None), ("", None), (None, None)])
def test_whole_counts_are_never_rounded(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parsing.whole_count(F.col("t"))).first()
    assert row[0] == value


def test_thresholds_beyond_all_numbers_are_rejected(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), (" 0.5",)], "t string")
    assert [r[0] for r in rows.select(parsing.finite_number(F.col("t"))).collect()] == [None, None, 0.5]
