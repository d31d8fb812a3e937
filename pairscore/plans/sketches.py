"""Approximate and exploratory jobs: sizing estimates, quantiles, heavy
hitters, word clusters and sampled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import records
from pairscore.operators.joins import join_small
from pairscore.operators.sampling import sample_records
from pairscore.plans.run import CollocationRun
from pairscore.plans.stages import corpus_run
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_gram_lines, read_stop_words

# HyperLogLog++ relative standard deviation; 1% keeps every decade well
# inside a 5% error band.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most m / accuracy.
QUANTILE_ACCURACY = 10_000
# Theta sketches keep at most 2 ** 14 hashes: an error of about 1% of the larger set.
SKETCH_LOG_ENTRIES = 14


def approx_distinct_pairs_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pairs per decade from the kept records, before any count.

    One pass with a HyperLogLog++ sketch per decade, merged across tasks; no
    pair-level shuffle.
    """
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    pair = F.concat_ws(" ", "w1", "w2")
    return kept.groupBy("decade").agg(
        F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("approx_pairs"))


def pair_summaries(kept: DataFrame) -> DataFrame:
    """``decade, pairs``: a theta sketch of each decade's distinct pairs, of bounded size."""
    pair = F.concat_ws(" ", "w1", "w2")
    return kept.groupBy("decade").agg(
        F.theta_sketch_agg(pair, SKETCH_LOG_ENTRIES).alias("pairs"))


def summary_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimates of how many pairs every two decades share and have between them.

    There is one summary per decade, so comparing each with all later ones is cheap.
    """
    a, b = summaries.alias("a"), summaries.alias("b")
    estimate = F.theta_sketch_estimate
    return a.join(b, F.col("a.decade") < F.col("b.decade")).select(
        F.col("a.decade").alias("decade_a"), F.col("b.decade").alias("decade_b"),
        estimate(F.theta_intersection("a.pairs", "b.pairs")).cast("double").alias("n_common"),
        estimate(F.theta_union("a.pairs", "b.pairs", SKETCH_LOG_ENTRIES)).cast("double").alias("n_either"))


def decade_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pairs any two decades share, estimated from stored summaries alone."""
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    return summary_overlaps(materialize(pair_summaries(kept), f"{new_run_dir(spark, 'overlap')}/summaries"))


def approx_npmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the scores per decade."""
    scored = corpus_run(spark, data_dir).scored.where(F.col("npmi").isNotNull())
    q = F.percentile_approx("npmi", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return scored.groupBy("decade").agg(q.alias("_q")).select(
        "decade", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"))


def frequent_pairs_sketch(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Pairs carrying at least ``share`` of their decade's occurrences.

    The count stage is one shuffle with map-side combining, so its exact
    counts cost no more than a mergeable sketch would; the estimate is the
    exact count, which meets any error bound.
    """
    run = corpus_run(spark, data_dir)
    with_n = join_small(run.pairs, run.totals, "decade", known_small=run.few_groups)
    return (with_n.where(F.col("c12") >= F.lit(share) * F.col("n"))
            .select("decade", "w1", "w2", F.col("c12").alias("est_c12")))


def sample_gram_records(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                        seed: int = 42) -> DataFrame:
    """Each raw record kept independently with probability ``fraction``."""
    return sample_records(read_gram_lines(spark, data_dir), fraction, seed)


def sampled_collocations(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                         seed: int = 42) -> DataFrame:
    """The whole run over a repeatable sample of the raw records."""
    lines = sample_records(read_gram_lines(spark, data_dir), fraction, seed)
    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    return CollocationRun(records.kept_records(lines, stops)).collocations()


def _both_ways(edges: DataFrame, group: str) -> DataFrame:
    """Undirected ``a, b`` edges as directed ``src, dst`` rows in both directions."""
    return (edges.select(group, F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select(group, F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct())


def connected_words(edges: DataFrame, work_dir: str, group: str = "decade",
                    max_rounds: int = 200) -> DataFrame:
    """``group, word, cluster``: connected components of an undirected word graph.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) contract each component to a
    star around its smallest word in O(log^2 n) rounds.  Each step is one
    aggregation and one join, and every node emits edges only towards the
    minimum of its neighbourhood, so no step enumerates pairs of neighbours.
    Each round's edges are written to the work folder, which keeps lineage
    one round deep; the loop stops when a round leaves the edges unchanged.
    """
    keys = [group, "src", "dst"]
    nodes = (edges.select(group, F.col("w1").alias("word"))
             .unionByName(edges.select(group, F.col("w2").alias("word"))).distinct())
    plain = edges.select(group, F.col("w1").alias("a"), F.col("w2").alias("b")).where(
        F.col("a") != F.col("b"))
    current = materialize(_both_ways(plain, group), f"{work_dir}/edges0")
    for i in range(1, max_rounds + 1):
        # Large star: link every larger neighbour of u to the minimum of u's neighbourhood.
        # It is written first, so that the join with it can split a hot centre.
        low = materialize(
            current.groupBy(group, "src").agg(F.least(F.col("src"), F.min("dst")).alias("m")),
            f"{work_dir}/low{i}")
        large = (current.join(low, [group, "src"]).where(F.col("dst") > F.col("src"))
                 .select(group, F.col("dst").alias("a"), F.col("m").alias("b")))
        large = materialize(_both_ways(large, group), f"{work_dir}/large{i}")
        # Small star: link u and its smaller neighbours to the smallest of them.
        smaller = large.where(F.col("dst") < F.col("src"))
        least = smaller.groupBy(group, "src").agg(F.min("dst").alias("m"))
        small = (smaller.join(least, [group, "src"])
                 .select(group, F.col("dst").alias("a"), F.col("m").alias("b"))
                 .where(F.col("a") != F.col("b"))
                 .unionByName(least.select(group, F.col("src").alias("a"), F.col("m").alias("b"))))
        updated = materialize(_both_ways(small, group), f"{work_dir}/small{i}")
        # Both edge sets are distinct: equal sizes and one-way containment mean equality.
        changed = (updated.count() != current.count()
                   or updated.join(current, keys, "left_anti").limit(1).count() > 0)
        current = updated
        if not changed:
            centre = current.groupBy(group, F.col("src").alias("word")).agg(
                F.min("dst").alias("_nearest"))
            return nodes.join(centre, [group, "word"], "left").select(
                group, "word", F.least(F.col("word"), F.coalesce("_nearest", "word")).alias("cluster"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def numbered_words(edges: DataFrame, path: str) -> DataFrame:
    """``decade, word, id``: every word on an edge, numbered in the order of decades and words."""
    words = (edges.select("decade", F.col("w1").alias("word"))
             .unionByName(edges.select("decade", F.col("w2").alias("word"))).distinct())
    return materialize(words.orderBy("decade", "word").withColumn("id", F.monotonically_increasing_id()), path)


def collocation_word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words linked by collocations, directly or through others, grouped per decade."""
    run = corpus_run(spark, data_dir)
    folder = f"{run.work_dir}/clusters"
    edges = materialize(run.collocations().select("decade", "w1", "w2"), f"{folder}/collocations")
    words = numbered_words(edges, f"{folder}/words")
    # The search writes and shuffles its edges many times, so they hold numbers and not words.
    for side in ("w1", "w2"):
        ids = words.select("decade", F.col("word").alias(side), F.col("id").alias(f"_{side}"))
        edges = edges.join(ids, ["decade", side])
    linked = edges.select("decade", F.col("_w1").alias("w1"), F.col("_w2").alias("w2"))
    clusters = materialize(connected_words(linked, folder), f"{folder}/found").select(
        F.col("word").alias("id"), F.col("cluster").alias("_first"))
    sizes = clusters.groupBy("_first").agg(F.count(F.lit(1)).alias("cluster_size"))
    named = sizes.join(words.select(F.col("id").alias("_first"), F.col("word").alias("cluster")), "_first")
    return words.join(clusters, "id").join(named, "_first").select(
        "decade", "word", "cluster", "cluster_size")
