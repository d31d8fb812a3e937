"""Document quality by pairwise ranking (Bradley-Terry).

The model learns from preferences: a document marked good is preferred to one
marked bad.  The chance that one document is preferred to another is the
logistic function of the difference of their scores, and a score is a weighted
sum of the text's features.  The cut between keeping and dropping is a quantile
of the scores of the training documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import (Texts, find_words, hash_words, keyed_texts, sum_per_document,
                                   text_slices)
from pairscore.llm.labelled import fold, marked_documents
from pairscore.sources.stages import materialize, new_run_dir

#: Preference pairs drawn for training: so many for each document, and so many in all at least.
PAIRS_EACH = 5
TRAINING_PAIRS = 100_000
#: Pairs are drawn within groups of about so many documents.
GROUP_DOCUMENTS = 10_000
RIDGE = 1.0
#: Distance of the two quantiles whose mean is the cut.
CUT_MARGIN = 0.01
#: The quantiles are off by at most one document in so many.
CUT_ACCURACY = 100_000
#: Numbers that ``features`` gives for a document.
N_FEATURES = 28


def features(texts: Texts) -> np.ndarray:
    """One row per document: shares of words and characters of several kinds."""
    data, offsets = texts
    words = find_words(texts)
    hashes = hash_words(texts, words)
    n_docs = len(offsets) - 1
    n_words = np.maximum(np.bincount(words.doc, minlength=n_docs), 1)
    n_bytes = np.maximum(np.diff(offsets), 1)

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, weights=flags, minlength=n_docs) / n_words

    def of_bytes(flags: np.ndarray) -> np.ndarray:
        return sum_per_document(flags, offsets) / n_bytes

    def repeats(lag: int) -> np.ndarray:
        same = np.zeros(len(hashes), bool)
        same[lag:] = (hashes[lag:] == hashes[:-lag]) & (words.doc[lag:] == words.doc[:-lag])
        return of_words(same)

    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    common = (data == 44) | (data == 46) | (data == 39) | (data == 45)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    symbol = ~(letter | digit | common | blank)
    first, last = data[words.starts], data[words.ends - 1]
    length = words.ends - words.starts
    last_symbol = symbol[words.ends - 1]
    shares = np.column_stack([
        of_bytes(upper), of_bytes(digit), of_bytes(symbol), of_bytes(data == 10),
        of_words(last_symbol & (length > 1)), of_words(last_symbol & (length == 1)),
        of_words((first >= 65) & (first <= 90)), of_words((last == 46) | (last == 44)),
        of_words(length <= 3), of_words(length >= 12), repeats(1), repeats(2), repeats(3)])
    size = np.log1p(np.bincount(words.doc, minlength=n_docs))
    return np.column_stack([shares, np.sqrt(shares), size, n_bytes / n_words / 10])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the cut that a kept document reaches."""
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.center) / self.spread, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 lies at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.cut, -30, 30)))


def _sums(groups: DataFrame, add: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of what ``add`` makes of a group's good and bad documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for group in batch.to_pylist():
                found = add(group["part"], _matrix(group["good"]), _matrix(group["bad"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    return np.sum([row.sums for row in groups.mapInArrow(run, "sums array<double>").toLocalIterator()], axis=0)


def _matrix(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows).reshape(-1, N_FEATURES)


def group_documents(measured: DataFrame, groups: int) -> DataFrame:
    """``part, good, bad``: the features of all documents, dealt into groups by their key."""
    def gather(table: pa.Table) -> pa.Table:
        rows = np.array(table.column("row").to_pylist(), dtype=float).reshape(-1, N_FEATURES)
        keys, good = (table.column(name).to_numpy() for name in ("key", "label"))
        order = np.lexsort([*rows.T, keys])
        rows, good = rows[order], good[order] == 1
        return pa.table({"part": table.column("part")[:1], "good": [rows[good].tobytes()],
                         "bad": [rows[~good].tobytes()]})

    part = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("part")
    return measured.select(part, "key", "label", "row").groupBy("part").applyInArrow(
        gather, "part long, good binary, bad binary")


def fit_preferences(groups: DataFrame, n_groups: int, n_good: int, n_bad: int,
                    ridge: float = RIDGE) -> QualityModel:
    """Learn from preferences of good over bad documents, drawn within every group.

    The cut is the quantile of all training scores below which the share of
    bad documents lies, taken midway between the quantiles just under and over
    it so that it does not touch either kind.  Without both kinds there is nothing to prefer: every
    document then scores 0.5 or, when all are bad, just below.
    """
    if not n_good or not n_bad:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES),
                            1e-3 if n_bad else 0.0)
    count = n_good + n_bad
    center = _sums(groups, lambda _, good, bad: good.sum(axis=0) + bad.sum(axis=0)) / count
    spread = np.maximum(np.sqrt(_sums(groups, lambda _, good, bad: (
        ((good - center) ** 2).sum(axis=0) + ((bad - center) ** 2).sum(axis=0))) / count), 1e-6)
    weights = np.zeros(N_FEATURES)
    for _ in range(30):
        def add(part: int, good: np.ndarray, bad: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            if not len(good) or not len(bad):
                return np.zeros((N_FEATURES + 1, N_FEATURES))
            pairs = max(PAIRS_EACH * (len(good) + len(bad)), TRAINING_PAIRS // n_groups)
            draw = np.random.default_rng([11, part])
            good, bad = (np.clip((rows - center) / spread, -8, 8) for rows in (good, bad))
            # Every document takes part about equally often as others of its kind.
            differences = (good[draw.permutation(pairs) % len(good)] - bad[draw.permutation(pairs) % len(bad)])
            chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
            return np.vstack([differences.T @ (1 - chance),
                              (differences * (chance * (1 - chance))[:, None]).T @ differences])

        sums = _sums(groups, add).reshape(N_FEATURES + 1, N_FEATURES)
        step = np.linalg.solve(sums[1:] + ridge * np.eye(N_FEATURES), sums[0] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    model = QualityModel(center, spread, weights, 0.0)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                yield pa.record_batch({"strength": np.concatenate(
                    [model.strength(_matrix(group[kind])) for kind in ("good", "bad")])})

    share = n_bad / count
    around = np.clip([share - CUT_MARGIN, share + CUT_MARGIN], 0, 1).tolist()
    cuts = groups.mapInArrow(rate, "strength double").agg(
        F.percentile_approx("strength", around, CUT_ACCURACY)).first()[0]
    return QualityModel(center, spread, weights, float(np.mean(cuts)))


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the ranking on all documents that ``labels.quality`` marks.

    Texts are measured where they lie; only their features are joined with the
    labels.  Groups are of bounded size, but hold documents of both kinds.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": part.column(0), "row": pa.array(
                list(features(texts)), pa.list_(pa.float64()))})

    folder = new_run_dir(documents.sparkSession, "quality")
    rows = keyed_texts(documents, "doc_id").mapInArrow(measure, "doc_id long, row array<double>")
    measured = materialize(rows.join(marked_documents(labels, "quality"), "doc_id").select(
        F.col("doc_id").alias("key"), "label", "row"), f"{folder}/measured")
    counts = {row.label: row["count"] for row in measured.groupBy("label").count().collect()}
    n_good, n_bad = counts.get(1, 0), counts.get(0, 0)
    n_groups = max(1, min((n_good + n_bad) // GROUP_DOCUMENTS, min(n_good, n_bad) // 30))
    groups = materialize(group_documents(measured, n_groups), f"{folder}/groups")
    return fit_preferences(groups, n_groups, n_good, n_bad)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document; a missing text counts as an empty one."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": part.column(0),
                                   "score": pa.array(model.score(features(texts)))})

    return keyed_texts(documents, "doc_id").mapInArrow(rate, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    Labels of documents whose id falls in part 1 of 3 are held out, so that
    the scores of those documents measure the model.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality(documents, labels.where(fold("doc_id", 3) != 1))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
