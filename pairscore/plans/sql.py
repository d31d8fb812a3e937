"""Reference SQL for the collocation queries, written for DuckDB.

Each constant states what one query returns, over the input tables
registered as views under their own names.  The test suite runs them in
DuckDB and compares the Spark results with them; they are never executed
by the library itself.  Scores are rounded to 6 decimals in the comparison
since the engines' logarithms differ in the last bits.
"""

# Raw lines split into fields, typed year and count.
_PARSED = r"""
parsed AS (
  SELECT rec_key, value, f,
         len(f) AS n_fields,
         f[1] AS ngram,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count
  FROM (SELECT rec_key, value,
               string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
        FROM gram_lines)
)"""

_STOPS_ANY = r"""
stops AS (
  SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
  FROM stop_words
  WHERE {lists} AND lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''
)"""
_STOPS = _STOPS_ANY.format(lists="list_name = 'default'")

_RECORDS = r"""
records AS (
  SELECT rec_key, ngram, year, match_count FROM parsed
  WHERE n_fields >= 5 AND year IS NOT NULL AND match_count IS NOT NULL
)"""

_KEPT = r"""
kept AS (
  SELECT rec_key, year, year - year % 10 AS decade,
         split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, match_count
  FROM records
  WHERE regexp_full_match(ngram, '[A-Za-z]+ [A-Za-z]+')
    AND lower(split_part(ngram, ' ', 1)) NOT IN (SELECT word FROM stops)
    AND lower(split_part(ngram, ' ', 2)) NOT IN (SELECT word FROM stops)
)"""

_SCORED = r"""
pairs AS (SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12 FROM kept GROUP BY ALL),
totals AS (SELECT decade, CAST(sum(c12) AS BIGINT) AS n FROM pairs GROUP BY ALL),
lefts AS (SELECT decade, w1, CAST(sum(c12) AS BIGINT) AS c1 FROM pairs GROUP BY ALL),
rights AS (SELECT decade, w2, CAST(sum(c12) AS BIGINT) AS c2 FROM pairs GROUP BY ALL),
scored AS (
  SELECT p.decade, p.w1, p.w2, p.c12, l.c1, r.c2, t.n,
         CASE WHEN p.c12 > 0 THEN (ln(p.c12) - ln(r.c2)) + (ln(t.n) - ln(l.c1)) END AS pmi,
         CASE WHEN p.c12 > 0 AND p.c12 <> t.n
              THEN ((ln(p.c12) - ln(r.c2)) + (ln(t.n) - ln(l.c1))) / -ln(p.c12::DOUBLE / t.n) END AS npmi
  FROM pairs p JOIN totals t USING (decade) JOIN lefts l USING (decade, w1)
       JOIN rights r USING (decade, w2)
),
sums AS (SELECT decade, sum(npmi) AS npmi_sum FROM scored GROUP BY ALL),
relative AS (
  SELECT s.*, m.npmi_sum, CASE WHEN m.npmi_sum <> 0 THEN s.npmi / m.npmi_sum END AS rel_npmi
  FROM scored s JOIN sums m USING (decade)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_BASE = _with(_PARSED, _STOPS, _RECORDS, _KEPT, _SCORED)


def collocations_at(min_npmi: float, rel_min_npmi: float) -> str:
    """Selected pairs at the given thresholds."""
    return _BASE + f"""
SELECT decade, w1, w2, npmi FROM relative
WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2)
  AND (npmi >= {min_npmi!r} OR rel_npmi >= {rel_min_npmi!r})"""


COLLOCATIONS = collocations_at(0.5, 0.2)

PARSED_RECORDS = _with(_PARSED, _RECORDS) + """
SELECT rec_key, ngram, year, match_count FROM records"""

QUARANTINED_LINES = _with(_PARSED) + """
SELECT rec_key, value,
       CASE WHEN n_fields < 5 THEN 'too_few_fields'
            WHEN year IS NULL THEN 'bad_year' ELSE 'bad_count' END AS reason
FROM parsed WHERE n_fields < 5 OR year IS NULL OR match_count IS NULL"""

NORMALIZED_STOP_WORDS = r"""
SELECT DISTINCT list_name, lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
FROM stop_words WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''"""

KEPT_RECORDS = _with(_PARSED, _STOPS, _RECORDS, _KEPT) + """
SELECT rec_key, year, decade, w1, w2, match_count FROM kept"""

PAIR_COUNT_STAGE = _BASE + """
SELECT decade, w1, w2, c12, false AS is_total FROM pairs
UNION ALL
SELECT decade, NULL, NULL, n, true FROM totals"""

LEFT_INFORMATION_STAGE = _BASE + """
SELECT decade, w1, w2, c12, n, c1, CASE WHEN c1 > 0 THEN ln(n) - ln(c1) END AS left_info
FROM scored"""

NPMI_STAGE = _BASE + """
SELECT decade, w1, w2, c12, c1, c2, n, pmi, npmi FROM scored"""

NPMI_SUM_STAGE = _BASE + """
SELECT decade, w1, w2, npmi, false AS is_total FROM scored
UNION ALL
SELECT decade, NULL, NULL, npmi_sum, true FROM sums"""

RELATIVE_NPMI_SCORES = _BASE + """
SELECT decade, w1, w2, npmi, npmi_sum, rel_npmi FROM relative WHERE npmi IS NOT NULL"""

PERFECT_PAIRS = _BASE + """
SELECT decade, w1, w2, c12 FROM scored WHERE c12 > 0 AND c12 = c1 AND c12 = c2"""

PAIRS_ABOVE_MIN_NPMI = _BASE + """
SELECT decade, w1, w2, npmi FROM scored WHERE npmi >= 0.5"""

PAIRS_ABOVE_RELATIVE_NPMI = _BASE + """
SELECT decade, w1, w2, rel_npmi FROM relative WHERE rel_npmi >= 5e-5"""

EXPLAINED_COLLOCATIONS = _BASE + """
SELECT decade, w1, w2, c12, c1, c2, n, npmi, npmi_sum, rel_npmi,
       CASE WHEN npmi >= 0.5 THEN 'absolute' ELSE 'relative' END AS passed_by
FROM relative
WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2)"""

TOP_COLLOCATIONS_PER_DECADE = _BASE + """,
sel AS (SELECT decade, w1, w2, npmi FROM relative
        WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2))
SELECT decade, CAST(rank AS INTEGER) AS rank, w1, w2, npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1 COLLATE "C", w2 COLLATE "C") AS rank
  FROM sel) WHERE rank <= 10"""

WEAKEST_COLLOCATIONS_PER_DECADE = _BASE + """,
sel AS (SELECT decade, w1, w2, npmi FROM relative
        WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2))
SELECT decade, CAST(rank AS INTEGER) AS rank, w1, w2, npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9), w1 COLLATE "C", w2 COLLATE "C") AS rank
  FROM sel) WHERE rank <= 10"""

ORDERED_COLLOCATIONS = _BASE + """,
sel AS (SELECT decade, w1, w2, npmi FROM relative
        WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2))
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9), w1 COLLATE "C", w2 COLLATE "C") AS INTEGER) AS pos,
       w1, w2, npmi
FROM sel"""

_SELECTED = """,
sel AS (SELECT decade, w1, w2, npmi FROM relative
        WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2))"""


def _variant(group_expr: str = "year - year % 10", lists: str = "list_name = 'default'",
             year_limit: str = "TRUE") -> str:
    """The base CTEs with another time group, stop list or year limit."""
    kept = _KEPT.replace("year - year % 10 AS decade", f"{group_expr} AS decade").replace(
        "WHERE regexp_full_match", f"WHERE ({year_limit}) AND regexp_full_match")
    return _with(_PARSED, _STOPS_ANY.format(lists=lists), _RECORDS, kept, _SCORED) + _SELECTED


COLLOCATIONS_BY_CENTURY = _variant("year - year % 100") + """
SELECT decade AS century, w1, w2, npmi FROM sel"""

ALL_YEARS_COLLOCATIONS = _variant("0") + """
SELECT w1, w2, npmi FROM sel"""

EXTENDED_STOP_LIST_COLLOCATIONS = _variant(lists="TRUE") + """
SELECT decade, w1, w2, npmi FROM sel"""

COLLOCATIONS_UNTIL_1949 = _variant(year_limit="year <= 1949") + """
SELECT decade, w1, w2, npmi FROM sel"""

NEGATIVE_SUM_DECADES = _BASE + _SELECTED + """
SELECT m.decade, m.npmi_sum,
       (SELECT count(npmi) FROM scored s WHERE s.decade = m.decade) AS n_pairs,
       (SELECT count(*) FROM sel WHERE sel.decade = m.decade AND sel.npmi < 0.5) AS n_relative_only
FROM sums m WHERE m.npmi_sum <= 0"""

DECADE_SUMMARY = _BASE + _SELECTED + """
SELECT s.decade, count(*) AS n_pairs, CAST(sum(c12) AS BIGINT) AS n,
       count(DISTINCT w1) AS n_first_words, count(DISTINCT w2) AS n_second_words,
       count(*) FILTER (WHERE c12 > 0 AND c12 = c1 AND c12 = c2) AS n_perfect,
       count(*) FILTER (WHERE npmi IS NULL) AS n_null, sum(npmi) AS npmi_sum,
       (SELECT count(*) FROM sel WHERE sel.decade = s.decade) AS n_selected
FROM scored s GROUP BY s.decade"""

THRESHOLD_SWEEP = _BASE + """
SELECT d.decade, t.min_npmi,
       (SELECT count(*) FROM scored s WHERE s.decade = d.decade AND s.npmi IS NOT NULL
          AND NOT (c12 = c1 AND c12 = c2) AND round(s.npmi, 9) >= t.min_npmi) AS n_selected
FROM (SELECT DISTINCT decade FROM scored WHERE npmi IS NOT NULL) d,
     (SELECT CAST(unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS min_npmi) t"""

NPMI_HISTOGRAM = _BASE + """
SELECT decade, CAST(CASE WHEN round(npmi, 9) >= 1 THEN 0.9 ELSE floor(round(npmi, 9) * 10) / 10 END AS DOUBLE) AS bin_low,
       count(*) AS n_pairs
FROM scored WHERE npmi IS NOT NULL GROUP BY ALL"""

COLLOCATION_LIFESPANS = _BASE + _SELECTED + """
SELECT w1, w2, min(decade) AS first_decade, max(decade) AS last_decade,
       CAST(count(*) AS INTEGER) AS n_decades, max(npmi) AS best_npmi
FROM sel GROUP BY ALL"""

CASE_VARIANT_PAIRS = _BASE + """
SELECT decade, lower(w1) AS w1_folded, lower(w2) AS w2_folded, CAST(count(*) AS INTEGER) AS n_forms,
       CAST(sum(c12) AS BIGINT) AS c12_total,
       arg_min(w1, (-c12, w1 COLLATE "C", w2 COLLATE "C")) AS main_w1,
       arg_min(w2, (-c12, w1 COLLATE "C", w2 COLLATE "C")) AS main_w2
FROM pairs GROUP BY decade, lower(w1), lower(w2) HAVING count(*) >= 2"""

WORD_POSITION_COUNTS = _with(_PARSED, _STOPS, _RECORDS, _KEPT) + """
SELECT decade, word, CAST(sum(cf) AS BIGINT) AS c_first, CAST(sum(cs) AS BIGINT) AS c_second FROM (
  SELECT decade, w1 AS word, match_count AS cf, 0 AS cs FROM kept
  UNION ALL SELECT decade, w2, 0, match_count FROM kept) GROUP BY ALL"""

TOP_FIRST_WORDS = _BASE + """
SELECT decade, CAST(rank AS INTEGER) AS rank, w1 AS word, c1 AS c_first, c1 / n AS share FROM (
  SELECT l.decade, l.w1, l.c1, t.n,
         row_number() OVER (PARTITION BY l.decade ORDER BY l.c1 DESC, l.w1 COLLATE "C") AS rank
  FROM lefts l JOIN totals t USING (decade) WHERE l.c1 > 0) WHERE rank <= 10"""

_REASONS = _with(_PARSED, _STOPS) + """,
reasons AS (
  SELECT rec_key, value, year, match_count, CASE
    WHEN n_fields < 5 THEN 'too_few_fields'
    WHEN year IS NULL THEN 'bad_year'
    WHEN match_count IS NULL THEN 'bad_count'
    WHEN NOT regexp_full_match(ngram, '[^ ]+ [^ ]+') THEN 'not_two_tokens'
    WHEN NOT regexp_full_match(ngram, '[A-Za-z]+ [A-Za-z]+') THEN 'not_letters'
    WHEN lower(split_part(ngram, ' ', 1)) IN (SELECT word FROM stops)
      OR lower(split_part(ngram, ' ', 2)) IN (SELECT word FROM stops) THEN 'stop_word'
    ELSE 'kept' END AS reason
  FROM parsed)"""

FILTER_DROP_REPORT = _REASONS + """
SELECT reason, count(*) AS n_lines FROM reasons GROUP BY ALL"""

YEAR_COVERAGE_REPORT = _REASONS + """
SELECT year, count(*) AS n_lines, count(*) FILTER (WHERE reason = 'kept') AS n_kept,
       CAST(coalesce(sum(match_count) FILTER (WHERE reason = 'kept'), 0) AS BIGINT) AS kept_count
FROM reasons WHERE reason NOT IN ('too_few_fields', 'bad_year', 'bad_count') GROUP BY ALL"""

DUPLICATE_LINE_REPORT = """
SELECT value, count(*) AS n_rows, min(rec_key) AS first_key FROM gram_lines
GROUP BY value HAVING count(*) > 1"""

STOP_WORD_IMPACT = _with(_PARSED, _STOPS, _RECORDS) + """,
cand AS (SELECT lower(split_part(ngram, ' ', 1)) AS a, lower(split_part(ngram, ' ', 2)) AS b, match_count
         FROM records WHERE regexp_full_match(ngram, '[A-Za-z]+ [A-Za-z]+'))
SELECT s.word, count(c.match_count) AS n_lines, CAST(coalesce(sum(c.match_count), 0) AS BIGINT) AS removed_count
FROM stops s LEFT JOIN cand c ON c.a = s.word OR c.b = s.word GROUP BY s.word"""

VALIDATE_RUN_REQUESTS = r"""
WITH v AS (
  SELECT run_id, first_year, last_year, sample_fraction,
    CASE WHEN regexp_full_match(trim(min_pmi, ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(min_pmi, ' 	') AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(trim(rel_min_pmi, ' 	'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(rel_min_pmi, ' 	') AS DOUBLE) END AS rel
  FROM run_requests),
r AS (SELECT *, CASE WHEN lo IS NULL THEN 'bad_min_pmi' WHEN rel IS NULL THEN 'bad_rel_min_pmi'
        WHEN first_year > last_year THEN 'bad_year_range'
        WHEN sample_fraction IS NOT NULL AND NOT (sample_fraction > 0 AND sample_fraction <= 1)
          THEN 'bad_sample_fraction' END AS reason FROM v)
SELECT run_id, lo AS min_npmi, rel AS rel_min_npmi,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r"""

_STAGE = r"""
WITH p AS (
  SELECT file_path, line_no, value, NOT contains(file_path, '/_temporary/') AS committed,
         regexp_extract(value, '^(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^ \t]+)$', ['d', 'a', 'b', 'c']) AS m
  FROM stage_lines),
q AS (
  SELECT file_path, line_no, committed, TRY_CAST(m.d AS INTEGER) AS decade, m.a AS a, m.b AS b,
         CASE WHEN regexp_full_match(m.c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(m.c AS DOUBLE) = floor(TRY_CAST(m.c AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(m.c AS DOUBLE) AS BIGINT) END AS count,
         m.a = '*' AND m.b = 'N' AS is_total
  FROM p WHERE regexp_full_match(value, '(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^ \t]+)')),
ok AS (SELECT * FROM q WHERE decade IS NOT NULL AND count IS NOT NULL)"""

READ_STAGE_LINES = _STAGE + """
SELECT file_path, line_no, decade, CASE WHEN is_total THEN NULL ELSE a END AS w1,
       CASE WHEN is_total THEN NULL ELSE b END AS w2, count, is_total
FROM ok WHERE committed"""

STAGE_TOTALS_CHECK = _STAGE + """
SELECT decade, CAST(coalesce(sum(count) FILTER (WHERE NOT is_total), 0) AS BIGINT) AS pair_sum,
       CAST(coalesce(sum(count) FILTER (WHERE is_total), 0) AS BIGINT) AS total_sum,
       coalesce(sum(count) FILTER (WHERE NOT is_total), 0) = coalesce(sum(count) FILTER (WHERE is_total), 0) AS ok
FROM ok WHERE committed GROUP BY decade"""

STAGE_FOLDER_AUDIT = _STAGE + """
SELECT l.file_path, NOT contains(l.file_path, '/_temporary/') AS committed, count(*) AS n_lines,
       count(ok.line_no) FILTER (WHERE NOT ok.is_total) AS n_pairs,
       count(ok.line_no) FILTER (WHERE ok.is_total) AS n_totals,
       count(*) - count(ok.line_no) AS n_bad
FROM stage_lines l LEFT JOIN ok USING (file_path, line_no) GROUP BY l.file_path"""

RATER_CONSISTENCY = r"""
WITH j AS (SELECT judgment_id, decade, regexp_replace(w1, '^\s+|\s+$', '', 'g') AS w1,
                  regexp_replace(w2, '^\s+|\s+$', '', 'g') AS w2, rater, verdict FROM pair_judgments),
c AS (SELECT a.rater, a.verdict = b.verdict AS agree FROM j a JOIN j b
      ON a.decade = b.decade AND a.w1 = b.w1 AND a.w2 = b.w2 AND a.rater <> b.rater
      AND a.verdict IS NOT NULL AND b.verdict IS NOT NULL)
SELECT r.rater, r.n_judgments, coalesce(x.n_compared, 0) AS n_compared, coalesce(x.n_agree, 0) AS n_agree
FROM (SELECT rater, count(*) AS n_judgments FROM j GROUP BY rater) r
LEFT JOIN (SELECT rater, count(*) AS n_compared, count(*) FILTER (WHERE agree) AS n_agree FROM c GROUP BY rater) x
USING (rater)"""

_UPDATES = r"""
upd_parsed AS (
  SELECT update_id, arrived_at, scanned_at, f[1] AS ngram,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
         len(f) AS n_fields
  FROM (SELECT DISTINCT ON (update_id) update_id, arrived_at, scanned_at,
               string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM gram_updates)),
upd AS (SELECT * FROM upd_parsed WHERE n_fields >= 5 AND year IS NOT NULL AND match_count IS NOT NULL)"""

MERGED_RECORDS = _with(_PARSED, _RECORDS, _UPDATES) + """,
latest AS (SELECT ngram, year, arg_max(match_count, (arrived_at, update_id)) AS u FROM upd GROUP BY ALL),
base AS (SELECT ngram, year, CAST(sum(match_count) AS BIGINT) AS b FROM records GROUP BY ALL)
SELECT ngram, year, coalesce(u, b) AS match_count, CASE WHEN u IS NOT NULL THEN 'update' ELSE 'base' END AS source
FROM base FULL OUTER JOIN latest USING (ngram, year)"""

UPDATE_TOUCHED_DECADES = _with(_PARSED, _RECORDS, _UPDATES) + """,
keys AS (SELECT DISTINCT year - year % 10 AS decade, ngram, year FROM upd),
flag AS (SELECT k.decade, EXISTS (SELECT 1 FROM records r WHERE r.ngram = k.ngram AND r.year = k.year) AS e FROM keys k)
SELECT f.decade, count(*) FILTER (WHERE e) AS n_restated, count(*) FILTER (WHERE NOT e) AS n_new,
       (SELECT count(*) FROM upd u WHERE u.year - u.year % 10 = f.decade
          AND epoch_us(u.arrived_at) - epoch_us(u.scanned_at) > 259200000000) AS n_late
FROM flag f GROUP BY f.decade"""

JUDGED_PAIR_SCORES = _BASE + _SELECTED + r""",
j AS (SELECT judgment_id, decade, regexp_replace(w1, '^\s+|\s+$', '', 'g') AS w1,
             regexp_replace(w2, '^\s+|\s+$', '', 'g') AS w2, verdict FROM pair_judgments)
SELECT j.judgment_id, j.decade, j.w1, j.w2, j.verdict, s.npmi, sel.w1 IS NOT NULL AS selected
FROM j LEFT JOIN scored s USING (decade, w1, w2) LEFT JOIN sel USING (decade, w1, w2)"""

JUDGMENT_AGREEMENT = _BASE + _SELECTED + r""",
j AS (SELECT decade, regexp_replace(w1, '^\s+|\s+$', '', 'g') AS w1,
             regexp_replace(w2, '^\s+|\s+$', '', 'g') AS w2, verdict, judged_at, judgment_id
      FROM pair_judgments WHERE verdict IS NOT NULL),
v AS (SELECT decade, w1, w2, arg_max(verdict, (judged_at, judgment_id)) AS verdict FROM j GROUP BY ALL),
x AS (SELECT v.*, sel.w1 IS NOT NULL AS selected FROM v LEFT JOIN sel USING (decade, w1, w2))
SELECT decade, count(*) FILTER (WHERE verdict = 'good' AND selected) AS tp,
       count(*) FILTER (WHERE verdict <> 'good' AND selected) AS fp,
       count(*) FILTER (WHERE verdict = 'good' AND NOT selected) AS fn,
       count(*) FILTER (WHERE verdict <> 'good' AND NOT selected) AS tn
FROM x GROUP BY decade"""

COMPARE_THRESHOLD_RUNS = _BASE + """
SELECT decade, w1, w2, CASE WHEN a THEN 'only_a' ELSE 'only_b' END AS side, npmi FROM (
  SELECT *, coalesce(npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2), false) AS a,
            coalesce(npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.7 OR rel_npmi >= 5e-5), false) AS b
  FROM relative) WHERE a <> b"""

WORD_PARTNERS = _BASE + _SELECTED + """
SELECT decade, word, CAST(rank AS INTEGER) AS rank, partner, position, npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade, word ORDER BY round(npmi, 9) DESC,
                               partner COLLATE "C", position COLLATE "C") AS rank
  FROM (SELECT decade, w1 AS word, w2 AS partner, 'first' AS position, npmi FROM sel
        UNION ALL SELECT decade, w2, w1, 'second', npmi FROM sel)) WHERE rank <= 3"""

RISING_COLLOCATIONS = _BASE + _SELECTED + """
SELECT decade, CAST(rank AS INTEGER) AS rank, w1, w2, prev_npmi, npmi, delta FROM (
  SELECT sel.decade, sel.w1, sel.w2, p.npmi AS prev_npmi, sel.npmi, sel.npmi - p.npmi AS delta,
         row_number() OVER (PARTITION BY sel.decade ORDER BY round(sel.npmi - p.npmi, 9) DESC,
                            sel.w1 COLLATE "C", sel.w2 COLLATE "C") AS rank
  FROM sel JOIN scored p ON p.decade = sel.decade - 10 AND p.w1 = sel.w1 AND p.w2 = sel.w2
  WHERE p.npmi IS NOT NULL) WHERE rank <= 10"""


_MERGED_AS_RECORDS = """
records AS (
  SELECT NULL::BIGINT AS rec_key, ngram, year, coalesce(u, b) AS match_count
  FROM (SELECT ngram, year, CAST(sum(match_count) AS BIGINT) AS b FROM base_records GROUP BY ALL) base
  FULL OUTER JOIN (SELECT ngram, year, arg_max(match_count, (arrived_at, update_id)) AS u
                   FROM upd GROUP BY ALL) latest USING (ngram, year)
)"""

_REFRESHED_BASE = _with(_PARSED, _RECORDS.replace("records AS", "base_records AS"), _UPDATES,
                        _MERGED_AS_RECORDS, _STOPS, _KEPT, _SCORED) + _SELECTED

REFRESHED_COLLOCATIONS = _REFRESHED_BASE + """
SELECT decade, w1, w2, npmi FROM sel"""

UPDATE_IMPACT_REPORT = r"""
WITH before AS (""" + COLLOCATIONS + r"""),
after AS (""" + REFRESHED_COLLOCATIONS + r""")
SELECT decade, w1, w2,
       CASE WHEN b.npmi IS NULL THEN 'added' WHEN a.npmi IS NULL THEN 'removed' ELSE 'rescored' END AS status,
       b.npmi AS npmi_before, a.npmi AS npmi_after
FROM before b FULL OUTER JOIN after a USING (decade, w1, w2)
WHERE b.npmi IS NULL OR a.npmi IS NULL OR abs(b.npmi - a.npmi) > 1e-9"""

DEDUPED_UPDATES = """
SELECT DISTINCT ON (update_id) update_id, scanned_at, arrived_at, value FROM gram_updates"""

DAILY_UPDATE_ARRIVALS = _with(_UPDATES) + """,
days AS (SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS n_rows,
                count(DISTINCT update_id) AS n_updates FROM gram_updates GROUP BY ALL),
late AS (SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
                count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(scanned_at) > 259200000000) AS n_late,
                count(*) FILTER (WHERE NOT (n_fields >= 5 AND year IS NOT NULL AND match_count IS NOT NULL)) AS n_malformed
         FROM upd_parsed GROUP BY ALL)
SELECT arrival_date, n_rows, n_updates, n_late, n_malformed FROM days JOIN late USING (arrival_date)"""

STREAM_UPDATE_PAIR_COUNTS = _with(_UPDATES, _STOPS) + """
SELECT year - year % 10 AS decade, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2,
       CAST(sum(match_count) AS BIGINT) AS c12, count(*) AS n_updates
FROM upd
WHERE regexp_full_match(ngram, '[A-Za-z]+ [A-Za-z]+')
  AND lower(split_part(ngram, ' ', 1)) NOT IN (SELECT word FROM stops)
  AND lower(split_part(ngram, ' ', 2)) NOT IN (SELECT word FROM stops)
GROUP BY ALL"""

RESUMED_COLLOCATIONS = _STAGE + "," + _SCORED.replace(
    "pairs AS (SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12 FROM kept GROUP BY ALL)",
    "pairs AS (SELECT decade, a AS w1, b AS w2, CAST(sum(count) AS BIGINT) AS c12 FROM ok "
    "WHERE committed AND NOT is_total GROUP BY ALL)") + _SELECTED + """
SELECT decade, w1, w2, npmi FROM sel"""


def collocations_for_request(min_npmi: float, rel_min_npmi: float,
                             first_year: int | None, last_year: int | None) -> str:
    """One submitted run: its year limits and thresholds."""
    limit = " AND ".join([f"year >= {first_year}" if first_year is not None else "TRUE",
                          f"year <= {last_year}" if last_year is not None else "TRUE"])
    return _variant(year_limit=limit).replace(
        "(npmi >= 0.5 OR rel_npmi >= 0.2)",
        f"(npmi >= {min_npmi!r} OR rel_npmi >= {rel_min_npmi!r})") + """
SELECT decade, w1, w2, npmi FROM sel"""

PAIR_COUNTS = _BASE + """
SELECT decade, w1, w2, c12 FROM pairs"""

DECADE_VOCABULARY = _BASE + """,
words AS (SELECT decade, w1 AS word, 1 AS f, 0 AS s FROM pairs UNION ALL SELECT decade, w2, 0, 1 FROM pairs),
per_word AS (SELECT decade, word, max(f) AS f, max(s) AS s FROM words GROUP BY ALL),
top AS (SELECT decade, sum(c1) AS top_c1 FROM (
          SELECT decade, c1, row_number() OVER (PARTITION BY decade ORDER BY c1 DESC, w1 COLLATE "C") AS r
          FROM lefts) WHERE r <= 100 GROUP BY decade)
SELECT p.decade, count(*) AS n_words, CAST(sum(f) AS BIGINT) AS n_first_words,
       CAST(sum(s) AS BIGINT) AS n_second_words,
       CASE WHEN any_value(t.n) > 0 THEN any_value(top.top_c1) / any_value(t.n) END AS top_first_share
FROM per_word p JOIN top USING (decade) JOIN totals t USING (decade) GROUP BY p.decade"""


def _cell(observed: str, row: str, column: str) -> str:
    return (f"CASE WHEN {observed} > 0 THEN ({observed}) * ln(({observed})::DOUBLE * n "
            f"/ (({row})::DOUBLE * ({column}))) ELSE 0 END")


COLLOCATION_EVIDENCE = _BASE + f"""
SELECT decade, w1, w2, c12, npmi,
       2 * ({_cell("c12", "c1", "c2")} + {_cell("c1 - c12", "c1", "n - c2")}
            + {_cell("c2 - c12", "n - c1", "c2")} + {_cell("n - c1 - c2 + c12", "n - c1", "n - c2")}) AS llr,
       c12 = c1 AND c12 = c2 AS is_perfect
FROM relative
WHERE npmi IS NOT NULL AND ((c12 = c1 AND c12 = c2) OR npmi >= 0.5 OR rel_npmi >= 0.2)"""

WORD_USAGE_CHANGE = _BASE + """,
entry AS (SELECT decade, w1 AS word, w2 AS other, 1 AS side, npmi FROM scored WHERE round(npmi, 9) > 0
          UNION ALL SELECT decade, w2, w1, 2, npmi FROM scored WHERE round(npmi, 9) > 0),
profile AS (SELECT decade, word, sqrt(sum(npmi * npmi)) AS length FROM entry GROUP BY ALL),
shared AS (SELECT a.decade, a.word, count(*) AS n_shared, sum(a.npmi * b.npmi) AS products
           FROM entry a JOIN entry b ON b.decade = a.decade - 10 AND b.word = a.word
             AND b.other = a.other AND b.side = a.side GROUP BY ALL)
SELECT a.decade, a.word, coalesce(s.n_shared, 0) AS n_shared,
       coalesce(s.products / (a.length * b.length), 0) AS similarity
FROM profile a JOIN profile b ON b.decade = a.decade - 10 AND b.word = a.word
LEFT JOIN shared s ON s.decade = a.decade AND s.word = a.word"""

RESUMED_STOPPED_RUNS = r"""
WITH line AS (
  SELECT run_folder, file_path, line_no, file_path LIKE 'out2/%' AS second,
         regexp_extract(value, '^(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^\t]+)$', ['d', 'w1', 'w2', 'v']) AS m
  FROM run_folders
  WHERE NOT contains(file_path, '/_temporary/')
    AND regexp_full_match(value, '(-?[0-9]+) ([^ \t]+) ([^ \t]+)\t([^\t]+)')),
pair AS (
  SELECT run_folder, m.d::INTEGER AS decade, m.w1 AS w1, m.w2 AS w2, arg_min(second, (file_path, line_no)) AS second,
         string_split(arg_min(m.v, (file_path, line_no)), ' ') AS v
  FROM line WHERE m.w1 <> '*' GROUP BY ALL),
counted AS (
  SELECT *, v[1]::DOUBLE AS c12, v[2]::DOUBLE AS n, v[3]::DOUBLE AS left_info,
         sum(v[1]::DOUBLE) OVER (PARTITION BY run_folder, decade, w2) AS c2
  FROM pair WHERE second),
scored AS (
  SELECT run_folder, decade, w1, w2, (ln(c12) - ln(c2) + left_info) / -ln(c12 / n) AS npmi
  FROM counted WHERE c12 > 0 AND c12 <> n
  UNION ALL
  SELECT run_folder, decade, w1, w2, v[1]::DOUBLE FROM pair WHERE NOT second AND isfinite(v[1]::DOUBLE)),
judged AS (
  SELECT *, sum(npmi) OVER (PARTITION BY run_folder, decade) AS s,
         count(*) OVER (PARTITION BY run_folder, decade, w1) AS n1,
         count(*) OVER (PARTITION BY run_folder, decade, w2) AS n2
  FROM scored)
SELECT run_folder, decade, w1, w2, npmi FROM judged
WHERE (n1 > 1 OR n2 > 1) AND (npmi >= 0.5 OR CASE WHEN s <> 0 THEN npmi / s >= 0.2 END)"""

COLLOCATIONS_OF_OWN_TEXTS = _with(_STOPS, r"""
line AS (SELECT coalesce('=' || source, '') AS decade, unnest(string_split(text, chr(10))) AS line
         FROM documents),
token AS (SELECT decade, regexp_extract_all(line, '[\p{L}\p{N}]+|[^ \t\r\p{L}\p{N}]') AS t FROM line),
every AS (SELECT decade, unnest(t[:-2]) AS w1, unnest(t[2:]) AS w2 FROM token WHERE len(t) > 1),
kept AS (SELECT decade, w1, w2, 1 AS match_count FROM every
         WHERE regexp_full_match(w1, '[A-Za-z]+') AND regexp_full_match(w2, '[A-Za-z]+')
           AND lower(w1) NOT IN (SELECT word FROM stops) AND lower(w2) NOT IN (SELECT word FROM stops))""",
    _SCORED) + """
SELECT CASE WHEN decade <> '' THEN decade[2:] END AS source, w1, w2, c12, npmi FROM relative
WHERE npmi IS NOT NULL AND NOT (c12 = c1 AND c12 = c2) AND (npmi >= 0.5 OR rel_npmi >= 0.2)"""

PAIR_HISTORY_BREAKS = _BASE + """,
history AS (
  SELECT w1, w2, decade, round(npmi, 9) AS x, count(*) OVER (PARTITION BY w1, w2) AS n,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY decade) AS at
  FROM scored WHERE npmi IS NOT NULL
),
splits AS (
  SELECT later.w1, later.w2, later.n, later.decade AS break_decade,
         avg(h.x) FILTER (h.at < later.at) AS mean_before, avg(h.x) FILTER (h.at >= later.at) AS mean_after,
         round(var_pop(h.x) FILTER (h.at < later.at) * (later.at - 1)
               + var_pop(h.x) FILTER (h.at >= later.at) * (later.n - later.at + 1), 9) AS cost
  FROM history later JOIN history h USING (w1, w2)
  WHERE later.n >= 4 AND later.at BETWEEN 3 AND later.n - 1
  GROUP BY later.w1, later.w2, later.n, later.decade, later.at
)
SELECT w1, w2, CAST(n AS INTEGER) AS n_decades, break_decade, mean_before, mean_after FROM splits
QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY cost, break_decade) = 1"""

JUDGED_PAIR_HISTORIES = _BASE + _SELECTED + r""",
asked AS (SELECT DISTINCT regexp_replace(w1, '^\s+|\s+$', '', 'g') AS w1,
                          regexp_replace(w2, '^\s+|\s+$', '', 'g') AS w2 FROM pair_judgments)
SELECT s.w1, s.w2, s.decade, s.c12, CASE WHEN s.n > 0 THEN s.c12 / s.n END AS share, s.npmi,
       EXISTS (SELECT 1 FROM sel c WHERE c.decade = s.decade AND c.w1 = s.w1 AND c.w2 = s.w2) AS selected
FROM scored s JOIN asked USING (w1, w2)"""

COLLOCATION_CONCORDANCE = f"""
WITH own AS ({COLLOCATIONS_OF_OWN_TEXTS}),""" + r"""
line AS (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM documents),
token AS (SELECT *, regexp_extract_all(line, '[\p{L}\p{N}]+|[^ \t\r\p{L}\p{N}]') AS t FROM line),
word AS (SELECT doc_id, source, line_no, unnest(t) AS w1, unnest(range(1, len(t) + 1)) AS token_no FROM token),
place AS (
  SELECT *, lead(w1) OVER line AS w2,
         string_agg(w1, ' ') OVER (PARTITION BY doc_id, line_no ORDER BY token_no
                                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
         string_agg(w1, ' ') OVER (PARTITION BY doc_id, line_no ORDER BY token_no
                                   ROWS BETWEEN 2 FOLLOWING AND 6 FOLLOWING) AS after
  FROM word WINDOW line AS (PARTITION BY doc_id, line_no ORDER BY token_no))
SELECT doc_id, line_no, token_no, w1, w2, coalesce(before, '') AS before, coalesce(after, '') AS after
FROM place JOIN (SELECT w1, w2, coalesce('=' || source, '') AS own FROM own) USING (w1, w2)
WHERE own = coalesce('=' || source, '')"""
