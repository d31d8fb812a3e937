"""Human judgments of candidate collocations set against the run.

A judged pair is (decade, w1, w2) with the words trimmed of white space and
their case kept.  Where a pair was judged several times, its verdict is the
latest non-null one (greatest ``judged_at``, then ``judgment_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.functions import scoring as S
from pairscore.functions.parsing import trim_space
from pairscore.operators import records
from pairscore.operators.joins import join_small, maybe_broadcast
from pairscore.plans.requests import (collocations_of_runs, distinct_limits, limits_with_year,
                                      runnable_requests)
from pairscore.plans.run import CollocationRun
from pairscore.plans.stages import corpus_run
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_gram_lines, read_stop_words, read_table


def judged_pairs(judgments: DataFrame) -> DataFrame:
    return judgments.withColumn("w1", trim_space(F.col("w1"))).withColumn(
        "w2", trim_space(F.col("w2")))


def latest_verdicts(judgments: DataFrame) -> DataFrame:
    """``decade, w1, w2, verdict``: each pair's latest non-null verdict."""
    rated = judged_pairs(judgments).where(F.col("verdict").isNotNull())
    return rated.groupBy("decade", "w1", "w2").agg(
        F.max_by("verdict", F.struct("judged_at", "judgment_id")).alias("verdict"))


def _with_run(pairs: DataFrame, run: CollocationRun) -> DataFrame:
    """Adds the pair's ``npmi`` (NULL if unscored) and whether the run selects it.

    The scored stage is first narrowed to the judged pairs by a semi join
    (broadcast when the judged keys are few), so the whole stage is never
    shuffled to meet a small set of judgments.
    """
    keys = ["decade", "w1", "w2"]
    judged = maybe_broadcast(pairs.select(*keys).distinct())
    scores = run.scored.join(judged, keys, "left_semi").select(*keys, "npmi")
    chosen = (run.collocations().join(judged, keys, "left_semi")
              .select(*keys, F.lit(True).alias("_selected")))
    joined = pairs.join(scores, keys, "left").join(chosen, keys, "left")
    return joined.withColumn("selected", F.coalesce("_selected", F.lit(False))).drop("_selected")


def judged_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each judgment beside the run's score and decision for the pair."""
    judgments = judged_pairs(read_table(spark, data_dir, "pair_judgments"))
    out = _with_run(judgments, corpus_run(spark, data_dir))
    return out.select("judgment_id", "decade", "w1", "w2", "verdict", "npmi", "selected")


def judgment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, the confusion counts of the run's selection against verdicts."""
    verdicts = latest_verdicts(read_table(spark, data_dir, "pair_judgments"))
    rated = _with_run(verdicts, corpus_run(spark, data_dir))
    good, sel = F.col("verdict") == "good", F.col("selected")
    return rated.groupBy("decade").agg(
        F.count(F.when(good & sel, 1)).alias("tp"),
        F.count(F.when(~good & sel, 1)).alias("fp"),
        F.count(F.when(good & ~sel, 1)).alias("fn"),
        F.count(F.when(~good & ~sel, 1)).alias("tn"))


def requested_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each submitted run against the human verdicts.

    A run answers for the judged pairs that occur within its year limits, so
    runs over different years are each measured on their own pairs.
    """
    work, keys = new_run_dir(spark, "run-quality"), ["decade", "w1", "w2"]
    verdicts = materialize(latest_verdicts(read_table(spark, data_dir, "pair_judgments")),
                           f"{work}/verdicts")
    # Submitted runs are a short list kept by hand.
    runs = runnable_requests(read_table(spark, data_dir, "run_requests")).collect()
    years = distinct_limits(runs)
    places = spark.createDataFrame([(r.run_id, years.index((r.first_year, r.last_year))) for r in runs],
                                   "run_id BIGINT, place BIGINT")
    if not runs:
        return places.selectExpr(
            "run_id", *[f"place AS {name}" for name in ("n_good", "n_bad", "good_selected", "bad_selected")],
            "CAST(NULL AS DOUBLE) AS precision", "CAST(NULL AS DOUBLE) AS recall")

    def tally(pairs: DataFrame, key: str, good: str, bad: str) -> DataFrame:
        return join_small(pairs, verdicts, keys).groupBy(key).agg(
            F.count(F.when(F.col("verdict") == "good", 1)).alias(good),
            F.count(F.when(F.col("verdict") == "bad", 1)).alias(bad))

    stops = records.stop_word_set(read_stop_words(spark, data_dir))
    kept = records.kept_records(read_gram_lines(spark, data_dir), stops)
    occurring = kept.join(
        maybe_broadcast(verdicts.select(*keys)), keys, "left_semi").select(*keys, "year").distinct()
    covered = occurring.select(*keys, F.explode(limits_with_year(years)).alias("_in")).select(
        *keys, "_in.place").distinct()
    chosen = collocations_of_runs(kept, runs, f"{work}/runs", verdicts.select(*keys))
    counts = ("n_good", "n_bad", "good_selected", "bad_selected")
    return (places.join(tally(covered, "place", "n_good", "n_bad"), "place", "left")
            .join(tally(chosen, "run_id", "good_selected", "bad_selected"), "run_id", "left")
            .select("run_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])
            .select("*", F.try_divide("good_selected", F.col("good_selected") + F.col("bad_selected"))
                    .alias("precision"), F.try_divide("good_selected", "n_good").alias("recall")))


def learned_threshold_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, the absolute threshold that best reproduces the verdicts.

    For a candidate t, correct = bad + (good - bad among predicted-good
    pairs with rounded score >= t).  Counts are accumulated from the top score
    down, first over bands a thousandth wide, then within each band, so no
    task holds all scores of a decade.
    """
    run = corpus_run(spark, data_dir)
    verdicts = latest_verdicts(read_table(spark, data_dir, "pair_judgments"))
    keys = ["decade", "w1", "w2"]
    train = verdicts.join(run.scored.where(F.col("npmi").isNotNull()), keys)
    r = S.rounded(F.col("npmi"))
    good = F.col("verdict") == "good"
    eligible = ~S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2"))
    per_score = train.groupBy("decade", r.alias("t")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(~good, 1)).alias("_bad"),
        F.sum(F.when(eligible, F.when(good, 1).otherwise(-1)).otherwise(0)).alias("_gain"))
    per_score = per_score.withColumn("_band", F.floor(F.col("t") * 1000))
    whole = Window.partitionBy("decade")
    higher = whole.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (per_score.groupBy("decade", "_band")
             .agg(*[F.sum(c).alias(c) for c in ("_rows", "_bad", "_gain")])
             .select("decade", "_band", F.sum("_rows").over(whole).alias("n_train"),
                     F.sum("_bad").over(whole).alias("_n_bad"),
                     F.coalesce(F.sum("_gain").over(higher), F.lit(0)).alias("_higher")))
    above = Window.partitionBy("decade", "_band").orderBy(F.desc("t")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scored = per_score.join(bands, ["decade", "_band"]).withColumn(
        "correct", F.col("_n_bad") + F.col("_higher") + F.sum("_gain").over(above))
    nothing = bands.select("decade", F.lit(2.0).alias("t"), "n_train",
                           F.col("_n_bad").alias("correct")).distinct()
    candidates = scored.select("decade", "t", "n_train", "correct").unionByName(nothing)
    best = candidates.groupBy("decade").agg(
        F.max_by(F.struct("t", "n_train", "correct"),
                 F.struct(F.col("correct"), -F.col("t"))).alias("_best"))
    return best.select("decade", F.col("_best.t").cast("double").alias("threshold"),
                       F.col("_best.n_train").cast("bigint").alias("n_train"),
                       (F.col("_best.correct") / F.col("_best.n_train")).alias("accuracy"))


def rater_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rater agrees with other raters on the same pair.

    Comparisons are counted, never enumerated: within a pair, a rater with
    g good and b bad verdicts meets the other raters' G - g good and B - b
    bad verdicts, agreeing g(G - g) + b(B - b) times out of
    (g + b)(G - g + B - b).
    """
    judgments = judged_pairs(read_table(spark, data_dir, "pair_judgments"))
    keys = ["decade", "w1", "w2"]
    rated = judgments.where(F.col("verdict").isNotNull())
    mine = rated.groupBy(*keys, "rater").agg(
        F.count(F.when(F.col("verdict") == "good", 1)).alias("own_good"),
        F.count(F.when(F.col("verdict") != "good", 1)).alias("own_bad"))
    pair_totals = mine.groupBy(*keys).agg(F.sum("own_good").alias("all_good"),
                                          F.sum("own_bad").alias("all_bad"))
    both = mine.join(pair_totals, keys)
    own_good, own_bad = F.col("own_good"), F.col("own_bad")
    others_good = F.col("all_good") - own_good
    others_bad = F.col("all_bad") - own_bad
    per_rater = both.groupBy("rater").agg(
        F.sum((own_good + own_bad) * (others_good + others_bad)).alias("n_compared"),
        F.sum(own_good * others_good + own_bad * others_bad).alias("n_agree"))
    everyone = judgments.groupBy("rater").agg(F.count(F.lit(1)).alias("n_judgments"))
    return everyone.join(per_rater, "rater", "left").select(
        "rater", "n_judgments",
        F.coalesce("n_compared", F.lit(0)).cast("bigint").alias("n_compared"),
        F.coalesce("n_agree", F.lit(0)).cast("bigint").alias("n_agree"))


FEATURES = ["npmi", "f_pmi", "f_c12", "f_c1", "f_c2", "f_share", "f_perfect"]


def classifier_features(run: CollocationRun) -> DataFrame:
    """Score-based features of every pair with a score: NPMI, PMI, log counts, share, perfect."""
    return run.relative.where(F.col("npmi").isNotNull()).select(
        "decade", "w1", "w2", "npmi",
        F.col("pmi").alias("f_pmi"),
        F.log1p("c12").alias("f_c12"), F.log1p("c1").alias("f_c1"), F.log1p("c2").alias("f_c2"),
        F.coalesce(F.col("c12") / F.col("n"), F.lit(0.0)).alias("f_share"),
        S.is_perfect(F.col("c12"), F.col("c1"), F.col("c2")).cast("double").alias("f_perfect"))


def train_classifier(features: DataFrame, verdicts: DataFrame):
    """Fit a logistic regression (Spark ML, on the executors) to verdicts on featured pairs."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    labelled = features.join(verdicts, ["decade", "w1", "w2"]).withColumn(
        "label", (F.col("verdict") == "good").cast("double"))
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                LogisticRegression(maxIter=50, regParam=0.01)])
    return pipeline.fit(labelled)


def rate_pairs(model, features: DataFrame) -> DataFrame:
    """``decade, w1, w2, npmi, probability, likely_collocation`` for every featured pair."""
    from pyspark.ml.functions import vector_to_array

    rated = model.transform(features)
    return rated.select("decade", "w1", "w2", "npmi",
                        vector_to_array("probability")[1].alias("probability"),
                        (F.col("prediction") == 1.0).alias("likely_collocation"))


def collocation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every scored pair as a likely collocation with a trained model.

    A logistic regression learns the latest verdicts from score-based
    features; every pair with a score is then rated, ``probability`` being
    the model's chance of 'good'.
    """
    features = classifier_features(corpus_run(spark, data_dir))
    verdicts = latest_verdicts(read_table(spark, data_dir, "pair_judgments"))
    return rate_pairs(train_classifier(features, verdicts), features)
