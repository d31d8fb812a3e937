"""Reports over one run: rankings, threshold aids, summaries and trends.

Every job takes ``(spark, data_dir)``.  Rankings use a row-number window
with a limit, which Spark executes as a per-task group limit before the
shuffle; full per-decade numbering uses one global range-partitioned sort,
so that no decade is ever sorted inside a single task.
"""

from __future__ import annotations

import functools
import itertools
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.functions import scoring as S
from pairscore.operators import counts, records
from pairscore.operators.joins import join_small
from pairscore.operators.select import (above_min_npmi, above_rel_npmi, filter_years, not_perfect,
                                        selection_predicate, strongest_first, top_k,
                                        weakest_first)
from pairscore.plans.run import DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI
from pairscore.plans.stages import corpus_run
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_gram_lines, read_stop_words

THRESHOLD_STEPS = [i / 10 for i in range(10)]


def _collocations(spark: SparkSession, data_dir: str, group: str = "decade",
                  stop_lists=(records.DEFAULT_LIST,)) -> DataFrame:
    return corpus_run(spark, data_dir, group, stop_lists).collocations()


def top_collocations_per_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k strongest collocations of each decade, rank 1 the strongest."""
    ranked = top_k(_collocations(spark, data_dir), ["decade"], strongest_first(), k)
    return ranked.select("decade", "rank", "w1", "w2", "npmi")


def weakest_collocations_per_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accepted collocations with the lowest scores in each decade."""
    ranked = top_k(_collocations(spark, data_dir), ["decade"], weakest_first(), k)
    return ranked.select("decade", "rank", "w1", "w2", "npmi")


def number_within_groups(df: DataFrame, group: str, score: str, name: str = "pos",
                         work_dir: str | None = None) -> DataFrame:
    """Number rows 1..m per group by (rounded score, w1, w2) ascending.

    One global sort on the full key, which is unique per row, so range
    partitioning can split any crowded group or score across tasks.  In
    the sorted output each row's record number within its partition is the
    lower 33 bits of ``monotonically_increasing_id``; the numbers are fixed
    by writing the sorted rows once.  Positions are then shifted by two
    small tables: rows before each partition, and each group's first
    position.
    """
    spark = df.sparkSession
    path = f"{work_dir or new_run_dir(spark, 'numbering')}/sorted"
    ordered = df.withColumn("_r", S.rounded(F.col(score))).orderBy(group, "_r", "w1", "w2")
    tagged = ordered.select("*", F.spark_partition_id().cast("bigint").alias("_part"),
                            F.monotonically_increasing_id().alias("_id"))
    tagged = materialize(tagged.withColumn(
        "_idx", F.col("_id") - F.shiftleft(F.col("_part"), 33)).drop("_id"), path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per sort partition: bounded by the partition count, not the data.
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    placed = join_small(tagged, before, "_part").withColumn(
        "_global", F.col("_before") + F.col("_idx"))
    starts = placed.groupBy(group).agg(F.min("_global").alias("_start"))
    numbered = join_small(placed, starts, group).withColumn(
        name, (F.col("_global") - F.col("_start") + 1).cast("int"))
    return numbered.drop("_r", "_part", "_idx", "_before", "_global", "_start")


def ordered_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations in output order per decade: weakest first, ties by the words."""
    numbered = number_within_groups(_collocations(spark, data_dir), "decade", "npmi")
    return numbered.select("decade", "pos", "w1", "w2", "npmi")


def explained_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations with the counts and sums behind each score."""
    selected = corpus_run(spark, data_dir).selected()
    passed_by = F.when(F.col("npmi") >= DEFAULT_MIN_NPMI, "absolute").otherwise("relative")
    return selected.select("decade", "w1", "w2", "c12", "c1", "c2", "n", "npmi", "npmi_sum",
                           "rel_npmi", passed_by.alias("passed_by"))


def negative_sum_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decades whose score sum is zero or negative, where the relative test misbehaves."""
    run = corpus_run(spark, data_dir)
    flagged = run.sums.where(F.col("npmi_sum") <= 0)
    scored = run.scored.groupBy("decade").agg(F.count("npmi").alias("n_pairs"))
    relative_only = (run.collocations().where(F.col("npmi") < DEFAULT_MIN_NPMI)
                     .groupBy("decade").agg(F.count(F.lit(1)).alias("n_relative_only")))
    out = (flagged.join(scored, "decade", "left").join(relative_only, "decade", "left"))
    return out.select("decade", "npmi_sum",
                      F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                      F.coalesce("n_relative_only", F.lit(0)).cast("bigint").alias("n_relative_only"))


def relative_npmi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored pair's share of its decade's score sum."""
    rel = corpus_run(spark, data_dir).relative.where(F.col("npmi").isNotNull())
    return rel.select("decade", "w1", "w2", "npmi", "npmi_sum", "rel_npmi")


def perfect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose words occur only with each other, judged on integer counts."""
    scored = corpus_run(spark, data_dir).scored
    return (scored.where(S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2")))
            .select("decade", "w1", "w2", "c12"))


def pairs_above_min_npmi(spark: SparkSession, data_dir: str,
                         min_npmi: float = DEFAULT_MIN_NPMI) -> DataFrame:
    """The absolute threshold alone (perfect pairs kept)."""
    scored = corpus_run(spark, data_dir).scored
    return above_min_npmi(scored, min_npmi).select("decade", "w1", "w2", "npmi")


def pairs_above_relative_npmi(spark: SparkSession, data_dir: str,
                              rel_min_npmi: float = 5e-5) -> DataFrame:
    """The relative threshold alone (perfect pairs kept)."""
    rel = corpus_run(spark, data_dir).relative
    return above_rel_npmi(rel, rel_min_npmi).select("decade", "w1", "w2", "rel_npmi")


def literal_float_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The floating-point test ``npmi < 1`` in place of the count test; perfect pairs may leak through."""
    selected = corpus_run(spark, data_dir).selected(literal=True)
    return selected.select("decade", "w1", "w2", "npmi")


def compare_threshold_runs(spark: SparkSession, data_dir: str,
                           setting_a: tuple[float, float] = (0.5, 0.2),
                           setting_b: tuple[float, float] = (0.7, 5e-5)) -> DataFrame:
    """Pairs selected by exactly one of two threshold settings.

    Both predicates are evaluated on the same scored rows in one pass, so
    no join between two result sets is needed.
    """
    rel = corpus_run(spark, data_dir).relative
    in_a = F.coalesce(selection_predicate(*setting_a), F.lit(False))
    in_b = F.coalesce(selection_predicate(*setting_b), F.lit(False))
    flagged = rel.withColumn("_a", in_a).withColumn("_b", in_b).where(F.col("_a") != F.col("_b"))
    side = F.when(F.col("_a"), "only_a").otherwise("only_b")
    return flagged.select("decade", "w1", "w2", side.alias("side"), "npmi")


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per decade of the run."""
    run = corpus_run(spark, data_dir)
    perfect = S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2"))
    per_decade = run.scored.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("c12").alias("n"),
        F.count_distinct("w1").alias("n_first_words"),
        F.count_distinct("w2").alias("n_second_words"),
        F.count(F.when(perfect, 1)).alias("n_perfect"),
        F.count(F.when(F.col("npmi").isNull(), 1)).alias("n_null"),
        F.sum("npmi").alias("npmi_sum"))
    selected = run.collocations().groupBy("decade").agg(F.count(F.lit(1)).alias("n_selected"))
    out = per_decade.join(selected, "decade", "left")
    return out.select("decade", "n_pairs", "n", "n_first_words", "n_second_words", "n_perfect",
                      "n_null", "npmi_sum",
                      F.coalesce("n_selected", F.lit(0)).cast("bigint").alias("n_selected"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, how many pairs each absolute threshold 0.0..0.9 would select.

    One aggregation computes all ten counts side by side; they are then
    unpivoted into rows.
    """
    scored = corpus_run(spark, data_dir).scored.where(F.col("npmi").isNotNull())
    r = S.rounded(F.col("npmi"))
    counted = scored.groupBy("decade").agg(*[
        F.count(F.when(not_perfect() & (r >= F.lit(t)), 1)).alias(f"t{i}")
        for i, t in enumerate(THRESHOLD_STEPS)])
    entries = F.array(*[F.struct(F.lit(t).cast("double").alias("min_npmi"),
                                 F.col(f"t{i}").cast("bigint").alias("n_selected"))
                        for i, t in enumerate(THRESHOLD_STEPS)])
    return counted.select("decade", F.inline(entries))


def npmi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair scores per decade in bins one tenth wide from -1 to 1."""
    scored = corpus_run(spark, data_dir).scored.where(F.col("npmi").isNotNull())
    r = S.rounded(F.col("npmi"))
    bin_low = F.when(r >= 1.0, F.lit(0.9)).otherwise(F.floor(r * 10) / 10)
    return (scored.groupBy("decade", bin_low.cast("double").alias("bin_low"))
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def collocation_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair ever selected, the decades that select it."""
    return _collocations(spark, data_dir).groupBy("w1", "w2").agg(
        F.min("decade").alias("first_decade"), F.max("decade").alias("last_decade"),
        F.count(F.lit(1)).cast("int").alias("n_decades"), F.max("npmi").alias("best_npmi"))


def rising_collocations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Selected pairs whose score rose most since the decade before."""
    run = corpus_run(spark, data_dir)
    previous = (run.scored.where(F.col("npmi").isNotNull())
                .select((F.col("decade") + 10).alias("decade"), "w1", "w2",
                        F.col("npmi").alias("prev_npmi")))
    candidates = (run.collocations().join(previous, ["decade", "w1", "w2"])
                  .withColumn("delta", F.col("npmi") - F.col("prev_npmi")))
    order = [F.desc(S.rounded(F.col("delta"))), F.col("w1").asc(), F.col("w2").asc()]
    ranked = top_k(candidates, ["decade"], order, k)
    return ranked.select("decade", "rank", "w1", "w2", "prev_npmi", "npmi", "delta")


def word_partners(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per decade and word, its k strongest collocation partners on either side."""
    sides = _collocations(spark, data_dir).select("decade", "npmi", F.inline(F.array(
        F.struct(F.col("w1").alias("word"), F.col("w2").alias("partner"),
                 F.lit("first").alias("position")),
        F.struct(F.col("w2").alias("word"), F.col("w1").alias("partner"),
                 F.lit("second").alias("position")))))
    order = [F.desc(S.rounded(F.col("npmi"))), F.col("partner").asc(), F.col("position").asc()]
    ranked = top_k(sides, ["decade", "word"], order, k)
    return ranked.select("decade", "word", "rank", "partner", "position", "npmi")


def case_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the case-sensitive count splits into several spellings."""
    pairs = corpus_run(spark, data_dir).pairs
    grouped = pairs.groupBy("decade", F.lower("w1").alias("w1_folded"),
                            F.lower("w2").alias("w2_folded")).agg(
        F.count(F.lit(1)).cast("int").alias("n_forms"),
        F.sum("c12").alias("c12_total"),
        F.min_by(F.struct("w1", "w2"), F.struct(-F.col("c12"), F.col("w1"), F.col("w2")))
        .alias("_main"))
    return grouped.where(F.col("n_forms") >= 2).select(
        "decade", "w1_folded", "w2_folded", "n_forms", "c12_total",
        F.col("_main.w1").alias("main_w1"), F.col("_main.w2").alias("main_w2"))


def word_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word stands first and second in the kept pairs of a decade."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    return counts.word_position_counts(kept)


def top_first_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first words holding the largest share of each decade's occurrences."""
    run = corpus_run(spark, data_dir)
    firsts = counts.left_marginals(run.pairs).where(F.col("c1") > 0)
    ranked = top_k(firsts, ["decade"], [F.desc("c1"), F.col("w1").asc()], k)
    with_n = join_small(ranked, run.totals, "decade", known_small=run.few_groups)
    return with_n.select("decade", "rank", F.col("w1").alias("word"),
                         F.col("c1").alias("c_first"),
                         (F.col("c1") / F.col("n")).alias("share"))


def collocations_by_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run with centuries as the independent time groups."""
    return _collocations(spark, data_dir, "century")


def all_years_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the entire corpus as one group."""
    return _collocations(spark, data_dir, "era").select("w1", "w2", "npmi")


def extended_stop_list_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run with every stop-word list applied."""
    return _collocations(spark, data_dir, "decade", None)


def collocations_until_year(spark: SparkSession, data_dir: str, last_year: int = 1949,
                            min_npmi: float = DEFAULT_MIN_NPMI,
                            rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
    """The run over records up to ``last_year`` only; later records count for nothing."""
    from pairscore.plans.run import CollocationRun
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    return CollocationRun(filter_years(kept, last=last_year)).collocations(min_npmi, rel_min_npmi)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidate lines and occurrences each default stop word removes."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    candidates = records.split_pairs(records.parse_records(read_gram_lines(spark, data_dir)))
    words = candidates.select("match_count", F.explode(F.array_distinct(
        F.array(F.lower("w1"), F.lower("w2")))).alias("word"))
    hits = (join_small(words, stops, "word").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("match_count").alias("removed_count")))
    return stops.join(hits, "word", "left").select(
        "word", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("removed_count", F.lit(0)).cast("bigint").alias("removed_count"))


def year_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: parsed lines, lines that survive the filters, and their occurrences."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    judged = records.line_filter_reasons(read_gram_lines(spark, data_dir), stops)
    parsed = judged.where(~F.col("reason").isin(*records.PARSE_REASONS))
    kept = F.col("reason") == "kept"
    return parsed.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        F.coalesce(F.sum(F.when(kept, F.col("match_count"))), F.lit(0)).cast("bigint")
        .alias("kept_count"))


def filter_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw lines each filter removes first, and how many survive."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    judged = records.line_filter_reasons(read_gram_lines(spark, data_dir), stops)
    return judged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts carried by more than one raw row; the run counts each copy."""
    lines = read_gram_lines(spark, data_dir)
    return (lines.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.min("rec_key").alias("first_key"))
            .where(F.col("n_rows") > 1))


def extend_chains(collocations: DataFrame, work_dir: str,
                  max_words: int | None = None) -> DataFrame:
    """Follow each collocation ``a b`` through ``b c``, ``c d`` and on.

    ``decade, words, n_words, chain_npmi, n_others, complete``: of several
    continuations the strongest is taken (ties by word), and ``n_others`` counts
    those passed over along the way.  So every collocation gives at most one
    chain, and a common middle word never multiplies its partners.  A chain
    ends where no collocation continues it or where a word would repeat;
    ``complete`` is false for one that ``max_words`` cut; without it none is cut.
    ``chain_npmi`` is the weakest link's score.
    """
    best = top_k(collocations, ["decade", "w1"], strongest_first(), 1)
    sizes = collocations.groupBy("decade", "w1").agg(F.count(F.lit(1)).alias("n"))
    # Written first, so that the joins with it can split a common middle word.
    onward = materialize(best.join(sizes, ["decade", "w1"]).select(
        "decade", F.col("w1").alias("last"), F.col("w2").alias("next"),
        F.col("npmi").alias("next_npmi"), (F.col("n") - 1).alias("passed")), f"{work_dir}/onward")
    chains = collocations.select(
        "decade", F.array("w1", "w2").alias("words"), F.col("npmi").alias("chain_npmi"),
        F.lit(0).cast("bigint").alias("n_others"))
    # Chains that have ended are left where they were written; only the others are joined again.
    ended: list[DataFrame] = []
    for length in itertools.count(3):
        joined = chains.withColumn("last", F.element_at("words", -1)).join(
            onward, ["decade", "last"], "left")
        goes_on = F.col("next").isNotNull() & ~F.array_contains("words", F.coalesce("next", "last"))
        if max_words is not None and length > max_words:
            ended.append(joined.select("decade", "words", "chain_npmi", "n_others",
                                       (~goes_on).alias("complete")))
            break
        step = materialize(joined.where(goes_on | (F.size("words") > 2)).select(
            "decade",
            F.when(goes_on, F.concat("words", F.array("next"))).otherwise(F.col("words")).alias("words"),
            F.when(goes_on, F.least("chain_npmi", "next_npmi")).otherwise(F.col("chain_npmi"))
            .alias("chain_npmi"),
            F.when(goes_on, F.col("n_others") + F.col("passed")).otherwise(F.col("n_others"))
            .alias("n_others"),
            (~goes_on).alias("complete")), f"{work_dir}/chains{length}")
        ended.append(step.where("complete"))
        chains = step.where("NOT complete").drop("complete")
        if chains.isEmpty():
            break
    return functools.reduce(DataFrame.unionAll, ended).where(F.size("words") > 2).select(
        "decade", F.array_join("words", " ").alias("words"), F.size("words").alias("n_words"),
        "chain_npmi", "n_others", "complete")


def multiword_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longer expressions from overlapping collocations of each decade."""
    return extend_chains(_collocations(spark, data_dir), new_run_dir(spark, "chains"))


def decade_vocabulary(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per decade: distinct kept words and how concentrated the first position is.

    ``n_words`` counts distinct words in either position, ``n_first_words``
    and ``n_second_words`` those in each position, and ``top_first_share``
    the share of the decade's occurrences held by its ``k`` most frequent
    first words.  A high share warns that the first-word marginal join
    will meet hot keys; it sizes a run before scoring.
    """
    run = corpus_run(spark, data_dir)
    words = run.pairs.select("decade", F.inline(F.array(
        F.struct(F.col("w1").alias("word"), F.lit(1).alias("first"), F.lit(0).alias("second")),
        F.struct(F.col("w2").alias("word"), F.lit(0).alias("first"), F.lit(1).alias("second")))))
    per_word = words.groupBy("decade", "word").agg(F.max("first").alias("is_first"),
                                                  F.max("second").alias("is_second"))
    sizes = per_word.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("is_first").cast("bigint").alias("n_first_words"),
        F.sum("is_second").cast("bigint").alias("n_second_words"))
    top = (top_k(counts.left_marginals(run.pairs), ["decade"], [F.desc("c1"), F.col("w1").asc()], k)
           .groupBy("decade").agg(F.sum("c1").alias("_top")))
    shares = join_small(top, run.totals, "decade", known_small=run.few_groups).select(
        "decade", F.when(F.col("n") > 0, F.col("_top") / F.col("n")).alias("top_first_share"))
    return sizes.join(shares, "decade").select(
        "decade", "n_words", "n_first_words", "n_second_words", "top_first_share")


def collocation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the counts attest each collocation and each scored perfect pair.

    NPMI is high for any two rare words that meet once.  ``llr``, the
    log-likelihood ratio, is small for such chance finds and large for pairs
    with many occurrences.
    """
    perfect = S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2"))
    chosen = perfect | selection_predicate(DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI)
    return corpus_run(spark, data_dir).relative.where(F.col("npmi").isNotNull() & chosen).select(
        "decade", "w1", "w2", "c12", "npmi",
        S.log_likelihood(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")).alias("llr"),
        perfect.alias("is_perfect"))


def usage_change(scored: DataFrame) -> DataFrame:
    """``decade, word, n_shared, similarity``: each word's company against the decade before.

    A word's profile holds its partners with a positive score, apart for each
    side, weighted by the score; ``similarity`` is the cosine of two profiles.
    Every score is sent to its own decade and, as the earlier one, to the next.
    One grouping by pair then puts both side by side, so no word's partners
    ever meet in one task.
    """
    now, before = F.col("now"), F.col("before")
    missing = F.lit(None).cast("double")
    placed = scored.where(S.rounded(F.col("npmi")) > 0).select("w1", "w2", F.inline(F.array(
        F.struct(F.col("decade").alias("decade"), F.col("npmi").alias("now"), missing.alias("before")),
        F.struct((F.col("decade") + 10).alias("decade"), missing.alias("now"),
                 F.col("npmi").alias("before")))))
    pairs = placed.groupBy("decade", "w1", "w2").agg(F.max("now").alias("now"),
                                                     F.max("before").alias("before"))
    words = pairs.select("decade", "now", "before", F.explode(F.array("w1", "w2")).alias("word"))
    compared = words.groupBy("decade", "word").agg(
        F.sum(now * now).alias("now_squares"), F.sum(before * before).alias("before_squares"),
        F.coalesce(F.sum(now * before), F.lit(0.0)).alias("products"),
        F.count(now * before).alias("n_shared"))
    return compared.where("now_squares > 0 AND before_squares > 0").select(
        "decade", "word", "n_shared",
        (F.col("products") / (F.sqrt("now_squares") * F.sqrt("before_squares"))).alias("similarity"))


def word_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose partners changed since the decade before have a low similarity."""
    return usage_change(corpus_run(spark, data_dir).scored)
