"""Each query against its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from pairscore.plans import histories, judgments, own_texts, reports, requests, resume, sql, stages, updates
from pairscore.streaming import updates as live
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (stages.extract_collocations, sql.COLLOCATIONS),
    (stages.parse_gram_records, sql.PARSED_RECORDS),
    (own_texts.collocation_concordance, sql.COLLOCATION_CONCORDANCE),
    (histories.pair_history_breaks, sql.PAIR_HISTORY_BREAKS),
    (histories.look_up_pair_histories, sql.JUDGED_PAIR_HISTORIES),
    (stages.quarantine_malformed_lines, sql.QUARANTINED_LINES),
    (stages.normalized_stop_words, sql.NORMALIZED_STOP_WORDS),
    (stages.kept_bigram_records, sql.KEPT_RECORDS),
    (stages.count_pairs_stage, sql.PAIR_COUNT_STAGE),
    (stages.left_information_stage, sql.LEFT_INFORMATION_STAGE),
    (stages.npmi_stage, sql.NPMI_STAGE),
    (stages.npmi_sum_stage, sql.NPMI_SUM_STAGE),
    (stages.write_pair_counts_by_decade, sql.PAIR_COUNTS),
    (reports.relative_npmi_scores, sql.RELATIVE_NPMI_SCORES),
    (reports.perfect_pairs, sql.PERFECT_PAIRS),
    (reports.pairs_above_min_npmi, sql.PAIRS_ABOVE_MIN_NPMI),
    (reports.pairs_above_relative_npmi, sql.PAIRS_ABOVE_RELATIVE_NPMI),
    (reports.explained_collocations, sql.EXPLAINED_COLLOCATIONS),
    (reports.top_collocations_per_decade, sql.TOP_COLLOCATIONS_PER_DECADE),
    (reports.weakest_collocations_per_decade, sql.WEAKEST_COLLOCATIONS_PER_DECADE),
    (reports.ordered_collocations, sql.ORDERED_COLLOCATIONS),
    (reports.collocations_by_century, sql.COLLOCATIONS_BY_CENTURY),
    (reports.all_years_collocations, sql.ALL_YEARS_COLLOCATIONS),
    (reports.extended_stop_list_collocations, sql.EXTENDED_STOP_LIST_COLLOCATIONS),
    (reports.collocations_until_year, sql.COLLOCATIONS_UNTIL_1949),
    (reports.negative_sum_decades, sql.NEGATIVE_SUM_DECADES),
    (reports.decade_summary, sql.DECADE_SUMMARY),
    (reports.threshold_sweep, sql.THRESHOLD_SWEEP),
    (reports.npmi_histogram, sql.NPMI_HISTOGRAM),
    (reports.collocation_lifespans, sql.COLLOCATION_LIFESPANS),
    (reports.case_variant_pairs, sql.CASE_VARIANT_PAIRS),
    (reports.word_position_counts, sql.WORD_POSITION_COUNTS),
    (reports.top_first_words, sql.TOP_FIRST_WORDS),
    (reports.filter_drop_report, sql.FILTER_DROP_REPORT),
    (reports.year_coverage_report, sql.YEAR_COVERAGE_REPORT),
    (reports.duplicate_line_report, sql.DUPLICATE_LINE_REPORT),
    (reports.stop_word_impact, sql.STOP_WORD_IMPACT),
    (reports.compare_threshold_runs, sql.COMPARE_THRESHOLD_RUNS),
    (reports.word_partners, sql.WORD_PARTNERS),
    (reports.rising_collocations, sql.RISING_COLLOCATIONS),
    (reports.decade_vocabulary, sql.DECADE_VOCABULARY),
    (requests.validate_run_requests, sql.VALIDATE_RUN_REQUESTS),
    (resume.read_stage_lines, sql.READ_STAGE_LINES),
    (resume.stage_totals_check, sql.STAGE_TOTALS_CHECK),
    (resume.stage_folder_audit, sql.STAGE_FOLDER_AUDIT),
    (judgments.rater_consistency, sql.RATER_CONSISTENCY),
    (judgments.judged_pair_scores, sql.JUDGED_PAIR_SCORES),
    (judgments.judgment_agreement, sql.JUDGMENT_AGREEMENT),
    (updates.merge_updates_into_records, sql.MERGED_RECORDS),
    (updates.update_touched_decades, sql.UPDATE_TOUCHED_DECADES),
    (updates.refresh_collocations_after_merge, sql.REFRESHED_COLLOCATIONS),
    (updates.update_impact_report, sql.UPDATE_IMPACT_REPORT),
    (live.stream_collocations_with_updates, sql.REFRESHED_COLLOCATIONS),
    (live.dedupe_update_deliveries, sql.DEDUPED_UPDATES),
    (live.daily_update_arrivals, sql.DAILY_UPDATE_ARRIVALS),
    (live.stream_update_pair_counts, sql.STREAM_UPDATE_PAIR_COUNTS),
    (resume.resume_from_stage_lines, sql.RESUMED_COLLOCATIONS),
    (resume.resume_stopped_runs, sql.RESUMED_STOPPED_RUNS),
    (reports.collocation_evidence, sql.COLLOCATION_EVIDENCE),
    (reports.word_usage_change, sql.WORD_USAGE_CHANGE),
    (own_texts.collocations_of_own_texts, sql.COLLOCATIONS_OF_OWN_TEXTS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, duck, job, query, sf):
    assert_same_rows(job(spark, data_dir(sf)), duck(query, sf))
