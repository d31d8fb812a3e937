"""The collocation run as a chain of Spark jobs with stage folders between them.

Job 1 counts pairs and group totals in one shuffle and writes the count
stage.  Job 2 joins the first- and second-word marginals back onto the pairs,
scores them and writes the scored stage.  Job 3 sums the scores per group.
Selection is then a filter over the scored stage with the per-group sums
broadcast.  Stages are read back from Parquet, so later jobs prune columns,
and a lost executor never recomputes the corpus scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators import counts, records, scores
from pairscore.operators.joins import is_small
from pairscore.operators.select import check_threshold, select_collocations
from pairscore.sources import text
from pairscore.sources.stages import materialize, new_run_dir

DEFAULT_MIN_NPMI = 0.5
DEFAULT_REL_MIN_NPMI = 0.2


class CollocationRun:
    """One run over a table of kept records (``group, w1, w2, match_count``).

    ``group`` names the independent time group column: ``decade``,
    ``century`` or ``era`` (one group for the whole corpus).  Stages are
    computed on first use and written under ``work_dir``.
    """

    def __init__(self, kept: DataFrame, group: str = "decade", work_dir: str | None = None):
        self.kept = kept
        self.group = group
        self.spark = kept.sparkSession
        self.work_dir = work_dir or new_run_dir(self.spark, "run")

    @cached_property
    def count_stage(self) -> DataFrame:
        """``group, w1, w2, c12, is_total``: job 1, pair counts plus group totals."""
        return materialize(counts.pair_counts_with_totals(self.kept, self.group),
                           f"{self.work_dir}/counts")

    @property
    def pairs(self) -> DataFrame:
        return (self.count_stage.where(~F.col("is_total"))
                .select(self.group, "w1", "w2", "c12"))

    @property
    def totals(self) -> DataFrame:
        return (self.count_stage.where(F.col("is_total"))
                .select(self.group, F.col("c12").alias("n")))

    @cached_property
    def few_groups(self) -> bool:
        """Whether per-group tables are small enough to broadcast.

        Counted once on the group totals.  Score sums have at most one row
        per group too, so the same answer bounds them.
        """
        return is_small(self.totals)

    @cached_property
    def lefts(self) -> DataFrame:
        """``group, w1, c1``, written so that the joins with it can split a hot word."""
        return materialize(counts.left_marginals(self.pairs, self.group), f"{self.work_dir}/lefts")

    @cached_property
    def rights(self) -> DataFrame:
        """``group, w2, c2``, written for the same reason."""
        return materialize(counts.right_marginals(self.pairs, self.group),
                           f"{self.work_dir}/rights")

    @property
    def left_information(self) -> DataFrame:
        """Job 2's relation: ``c12, n, c1, left_info`` per pair."""
        return scores.with_left_information(self.pairs, self.totals, self.group, self.few_groups,
                                           self.lefts)

    @cached_property
    def scored(self) -> DataFrame:
        """``group, w1, w2, c12, c1, c2, n, pmi, npmi``: the scored stage.

        Its folder holds the counts.  The scores follow from them and are worked out
        on reading, as they would take more room than all counts together.
        """
        return scores.with_scores(materialize(
            scores.with_marginals(self.pairs, self.totals, self.group, self.few_groups,
                                  self.lefts, self.rights), f"{self.work_dir}/scored"))

    @property
    def sums(self) -> DataFrame:
        """``group, npmi_sum``: the score sum of each group, summed from the scored stage.

        The scored stage is read without its words, partially summed per task
        and combined in a shuffle of one row per group and task.
        """
        return scores.npmi_sums(self.scored, self.group)

    @property
    def relative(self) -> DataFrame:
        """The scored stage plus ``npmi_sum`` and ``rel_npmi``."""
        return scores.with_relative(self.scored, self.sums, self.group, self.few_groups)

    @property
    def score_sum_stage(self) -> DataFrame:
        return scores.with_score_sum_rows(self.scored, self.sums, self.group)

    def selected(self, min_npmi: float = DEFAULT_MIN_NPMI,
                 rel_min_npmi: float = DEFAULT_REL_MIN_NPMI, literal: bool = False) -> DataFrame:
        """Scored rows that pass selection, with every score column kept."""
        return select_collocations(self.relative, min_npmi, rel_min_npmi, literal)

    def collocations(self, min_npmi: float = DEFAULT_MIN_NPMI,
                     rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
        """``group, w1, w2, npmi`` of the selected pairs."""
        return self.selected(min_npmi, rel_min_npmi).select(self.group, "w1", "w2", "npmi")

    def write_text_stages(self) -> None:
        """Write every stage in the stage line format under ``work_dir/text``."""
        g = self.group
        text.write_lines(text.count_stage_lines(self.count_stage, g), f"{self.work_dir}/text/counts")
        text.write_lines(text.left_info_lines(self.left_information, g),
                         f"{self.work_dir}/text/left_info")
        text.write_lines(text.score_lines(self.scored, g), f"{self.work_dir}/text/scored")
        text.write_lines(text.score_sum_stage_lines(self.score_sum_stage, g),
                         f"{self.work_dir}/text/score_sums")


def run_collocations(lines: DataFrame, stop_words: DataFrame, group: str = "decade",
                     stop_lists: tuple[str, ...] | None = (records.DEFAULT_LIST,),
                     work_dir: str | None = None) -> CollocationRun:
    """A run over raw corpus lines (``rec_key, value``) and a stop-word table."""
    stops = records.stop_word_set(stop_words, stop_lists)
    return CollocationRun(records.kept_records(lines, stops, group), group, work_dir)


def find_collocations(lines: DataFrame, stop_words: DataFrame,
                      min_npmi: float = DEFAULT_MIN_NPMI,
                      rel_min_npmi: float = DEFAULT_REL_MIN_NPMI,
                      group: str = "decade", output_dir: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """The whole run: raw lines to the selected collocations of every group.

    Both thresholds are checked before any data is read.  The count and
    scored stages are written under the run folder; with ``output_dir`` the
    collocations are also written there as ``decade w1 w2<TAB>npmi`` lines.
    """
    check_threshold("min_npmi", min_npmi)
    check_threshold("rel_min_npmi", rel_min_npmi)
    run = run_collocations(lines, stop_words, group, work_dir=work_dir)
    result = run.collocations(min_npmi, rel_min_npmi)
    if output_dir:
        text.write_lines(text.collocation_lines(result, group), output_dir)
    return result
