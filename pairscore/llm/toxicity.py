"""Toxicity by a subsequence string kernel, robust to gaps and inserted characters.

Two words are similar when they share many subsequences of three characters,
where a subsequence may skip letters at a price per skipped one.  Punctuation and
invisible characters are taken out first, at a fixed price.  So ``idiot``,
``id-iot`` and ``i...d...i...o...t`` stay close.  A support vector machine on
this kernel separates insulting from ordinary words.  It is trained in the
Nyström approximation: words are described by their similarity to a few
landmark words.  A document is as toxic as its worst word.

As the kernel is a sum over subsequences, the trained machine folds into one
table of weights, and scoring a text is a look-up per subsequence.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import Texts, Words, as_bytes, find_words, keyed_texts, text_slices
from pairscore.llm.labelled import fold, labelled_texts
from pairscore.sources.stages import materialize, new_run_dir

#: At most so many labelled documents are used for training.
TRAINING_DOCUMENTS = 8_000
LANDMARKS = 200
#: What each skipped letter costs a subsequence, and how many may be skipped in each gap.
GAP_DECAY = 0.5
MAX_GAP = 2
#: What punctuation and invisible characters between its letters cost it, however many.
BREAK_PRICE = 0.5
#: How much more frequent in toxic documents an insult is, and how many words may reach
#: its frequency there by chance.
MIN_LIFT = 10
MAX_BY_CHANCE = 0.1
#: Trainings, each with the hardest counter-examples of the one before.
HARD_ROUNDS = 4
SYMBOLS = 48
EDGE = SYMBOLS - 1
TABLE = SYMBOLS ** 3


@lru_cache(maxsize=1)
def symbol_classes() -> np.ndarray:
    """Each character's class: letters in either case, digits read as letters, others.

    Class 0 stands for punctuation and invisible characters, -1 for spaces.
    Accented letters count as plain ones; letters of other scripts share the
    classes above the letters.  The last class marks the edges of a word.
    """
    classes = np.zeros(sys.maxunicode + 1, np.int8)
    for code in range(128, len(classes)):
        character = chr(code)
        kind = unicodedata.category(character)[0]
        if kind == "Z":
            classes[code] = -1
        elif kind in "LNM" and not re.match("COMBINING|VARIATION|.*FILLER",
                                            unicodedata.name(character, "")):
            plain = unicodedata.normalize("NFKD", character)[0].lower()
            classes[code] = (ord(plain) - 96 if "a" <= plain <= "z"
                             else 27 + code % (EDGE - 27))
    for i in range(26):
        classes[65 + i] = classes[97 + i] = 1 + i
    for written, meant in zip("013457@", "oieasta"):
        classes[ord(written)] = classes[ord(meant)]
    classes[[9, 10, 11, 12, 13, 32]] = -1
    return classes


def read_symbols(texts: Texts) -> Texts:
    """The class of every character instead of the UTF-8 bytes."""
    data, offsets = texts
    first = (data & 0xC0) != 0x80
    at = np.flatnonzero(first)
    lead = data[at]
    codes = lead.astype(np.int32)
    for more, least, bits in ((1, 0xC0, 11), (2, 0xE0, 16), (3, 0xF0, 21)):
        wide = np.flatnonzero(lead >= least)
        follow = data[np.minimum(at[wide] + more, len(data) - 1)] & 0x3F
        codes[wide] = (codes[wide] << 6 | follow) & ((1 << bits) - 1)
    return Texts(symbol_classes()[np.minimum(codes, sys.maxunicode)],
                 np.concatenate([[0], np.cumsum(first)])[offsets])


class Spelled(NamedTuple):
    """The letters of some words without what stands between them.

    ``breaks`` counts the places before each letter where something was taken out.
    """
    letters: np.ndarray
    breaks: np.ndarray
    words: Words


def spell(symbols: Texts, words: Words) -> Spelled:
    """Take everything but letters out of words that together hold all letters."""
    inside = symbols.data > 0
    where = np.flatnonzero(inside)
    before = np.concatenate([[0], np.cumsum(inside)])
    return Spelled(symbols.data[where].astype(np.int64),
                   np.cumsum(np.diff(where, prepend=-1) > 1),
                   Words(before[words.starts], before[words.ends], words.doc))


def spell_listed(texts: Texts) -> Spelled:
    """Every text as one word."""
    symbols = read_symbols(texts)
    return spell(symbols, Words(symbols.offsets[:-1], symbols.offsets[1:],
                                np.arange(len(symbols.offsets) - 1)))


def spell_documents(texts: Texts) -> Spelled:
    """The words of documents; those without letters vanish.

    Neighbours of at most one letter each, as in ``i d i o t`` or ``i - d - i - o - t``,
    are one word.
    """
    symbols = read_symbols(texts)
    shown = np.where(symbols.data < 0, ord(" "), ord("x"))
    letters, breaks, words = spell(symbols, find_words(Texts(shown, symbols.offsets)))
    single = words.ends - words.starts <= 1
    joined = np.zeros(len(single), bool)
    joined[1:] = single[1:] & single[:-1] & (words.doc[1:] == words.doc[:-1])
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(single)) - 1 if len(first) else first
    starts, ends, doc = words.starts[first], words.ends[last], words.doc[first]
    kept = ends > starts
    return Spelled(letters, breaks, Words(starts[kept], ends[kept], doc[kept]))


def subsequences(spelled: Spelled) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes, words and weights of all subsequences, one pair of gaps at a time.

    Whatever was taken out between its letters costs a subsequence ``BREAK_PRICE`` once.
    """
    letters, breaks, words = spelled
    lengths = words.ends - words.starts
    word = np.repeat(np.arange(len(lengths)), lengths)

    def price(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.where(breaks[start] == breaks[end], 1.0, BREAK_PRICE)

    for one in range(1, MAX_GAP + 2):
        for two in range(1, MAX_GAP + 2):
            n = max(len(letters) - one - two, 0)
            at = np.flatnonzero(word[:n] == word[one + two:])
            code = (letters[at] * SYMBOLS + letters[at + one]) * SYMBOLS + letters[at + one + two]
            yield code, word[at], GAP_DECAY ** (one + two - 2) * price(at, at + one + two)
    long = np.flatnonzero(lengths > 1)
    starts, ends = words.starts[long], words.ends[long]
    yield ((EDGE * SYMBOLS + letters[starts]) * SYMBOLS + letters[starts + 1], long,
           price(starts, starts + 1))
    yield ((letters[ends - 2] * SYMBOLS + letters[ends - 1]) * SYMBOLS + EDGE, long,
           price(ends - 2, ends - 1))


def describe(words: list[str]) -> np.ndarray:
    """Subsequence weights of a few words, each row of length 1 (or 0 if it has none)."""
    rows = np.zeros((len(words), TABLE), np.float32)
    for code, word, weight in subsequences(spell_listed(as_bytes(pa.array(words, pa.string())))):
        np.add.at(rows, (word, code), weight)
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows


def train_machine(similar: np.ndarray, positive: np.ndarray, cost: np.ndarray,
                  ridge: float = 1e-3) -> np.ndarray:
    """Weights and intercept of a linear support vector machine (squared hinge loss)."""
    rows = np.column_stack([similar, np.ones(len(similar))])
    sign = np.where(positive, 1.0, -1.0)
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        active = sign * (rows @ weights) < 1
        part = rows[active] * cost[active, None]
        solved = np.linalg.solve(part.T @ rows[active] + ridge * np.eye(rows.shape[1]),
                                 part.T @ sign[active])
        if np.abs(solved - weights).max() < 1e-6:
            break
        weights = solved
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every subsequence and the intercept; ``steep`` maps margins to scores."""
    table: np.ndarray
    intercept: float
    steep: float = 4.0

    def word_margins(self, spelled: Spelled) -> np.ndarray:
        total = np.zeros(len(spelled.words.starts))
        norm = np.zeros(len(total))
        for code, word, weight in subsequences(spelled):
            total += np.bincount(word, self.table[code] * weight, len(total))
            norm += np.bincount(word, weight ** 2, len(total))
        return total / np.sqrt(np.maximum(norm, 1)) + self.intercept

    def worst_margins(self, texts: Texts) -> np.ndarray:
        """The margin of each document's worst word; very low for texts without words."""
        spelled = spell_documents(texts)
        worst = np.full(len(texts.offsets) - 1, -30.0)
        np.maximum.at(worst, spelled.words.doc, self.word_margins(spelled))
        return worst

    def score(self, texts: Texts) -> np.ndarray:
        """0 to 1 per document, by its worst word; (nearly) 0 for texts without words."""
        return 1 / (1 + np.exp(-np.clip(self.steep * self.worst_margins(texts), -30, 30)))


def witnesses_of(counts: pd.DataFrame, n_toxic: int, n_clean: int, limit: int) -> pd.DataFrame:
    """Words that mark toxic documents, the most frequent first.

    A word counts when it is far more frequent in toxic documents than in others
    and chance alone would hardly bring any word to that many of them.
    """
    lift = (counts["toxic"] / n_toxic) / ((counts["clean"] + 0.5) / n_clean)
    share = n_toxic / (n_toxic + n_clean)
    total = counts["toxic"] + counts["clean"]
    as_frequent = len(total) - np.searchsorted(np.sort(total), counts["toxic"])
    by_chance = share ** counts["toxic"] * as_frequent
    found = counts[(lift >= MIN_LIFT) & (by_chance < MAX_BY_CHANCE)]
    return found.sort_values(["toxic", "word"], ascending=[False, True]).head(limit)


def fit_words(counts: pd.DataFrame, n_toxic: int, n_clean: int,
              landmarks: int = LANDMARKS) -> ToxicityModel:
    """Learn which words make documents toxic when only whole documents are marked.

    ``counts`` holds for every ``word`` how many ``toxic`` and ``clean`` documents
    contain it.  Frequent words of clean documents are the first
    counter-examples; after each training those that still look most like an
    insult join them.  Without both kinds of documents every text scores as
    harmless.
    """
    harmless = ToxicityModel(np.zeros(TABLE, np.float32), -1.0)
    if not n_toxic or not n_clean:
        return harmless
    insults = witnesses_of(counts, n_toxic, n_clean, 5 * landmarks)
    clean = counts[counts["clean"] > 0].sort_values(["clean", "word"], ascending=[False, True])
    if insults.empty or clean.empty:
        return harmless
    positive, others = list(insults["word"]), list(clean["word"])
    negative = others[:10 * landmarks]
    anchors = describe(positive[:landmarks // 2] + negative[:landmarks // 2])
    # Other subsequences are no part of any similarity to a landmark.
    used = np.flatnonzero(anchors.any(axis=0))
    anchors = anchors[:, used]
    values, vectors = np.linalg.eigh(anchors @ anchors.T)
    kept = values > 1e-4
    project = anchors.T @ (vectors[:, kept] / np.sqrt(values[kept]))

    def embed(words: list[str]) -> np.ndarray:
        return np.concatenate([describe(words[i:i + 50])[:, used] @ project
                               for i in range(0, len(words), 50)])

    # In parts, as each letter takes many times its own size while words are compared.
    all_others = [spell_listed(as_bytes(pa.array(others[i:i + 10_000], pa.string())))
                  for i in range(0, len(others), 10_000)]
    weight = insults["toxic"].to_numpy() / insults["toxic"].sum()
    good, bad = embed(positive), embed(negative)
    for _ in range(HARD_ROUNDS):
        cost = np.concatenate([weight, np.full(len(bad), 1 / len(bad))])
        weights = train_machine(np.concatenate([good, bad]), np.arange(len(cost)) < len(good), cost)
        table = np.zeros(TABLE, np.float32)
        table[used] = project @ weights[:-1]
        model = ToxicityModel(table, float(weights[-1]))
        margins = np.concatenate([model.word_margins(part) for part in all_others])
        hardest = np.argsort(-margins, kind="stable")[:2 * landmarks]
        bad = np.concatenate([bad, embed([others[i] for i in hardest])])
    return model


def best_cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between margins that best separates both kinds of documents.

    Both kinds weigh the same, however many documents each has.
    """
    order = np.argsort(margins, kind="stable")
    margins, toxic = margins[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    blamed = 1 - np.concatenate([[0], np.cumsum(~toxic)]) / max((~toxic).sum(), 1)
    edges = np.concatenate([[margins[0] - 1], margins, [margins[-1] + 1]])
    wrong = np.where(np.diff(edges) > 0, missed + blamed, np.inf)
    at = int(np.argmin(wrong))
    return float(edges[at] + edges[at + 1]) / 2


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``limit`` documents that ``labels.toxic`` marks."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    marked = materialize(labelled_texts(documents, labels, "toxic", limit),
                         f"{new_run_dir(documents.sparkSession, 'toxicity')}/marked")
    counts = (marked.select("label", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .toPandas())
    n_toxic, n_clean = (marked.agg(F.coalesce(F.sum("label"), F.lit(0)),
                                   F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first())
    model = fit_words(counts[counts["word"] != ""], int(n_toxic), int(n_clean))
    if not model.table.any():
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.record_batch({"label": part.column(2),
                                   "margin": pa.array(model.worst_margins(texts))})

    found = marked.mapInArrow(measure, "label int, margin double").toPandas()
    cut = best_cut(found["margin"].to_numpy(), found["label"].to_numpy() == 1)
    return replace(model, intercept=model.intercept - cut)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document; missing and empty texts score 0."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": part.column(0),
                                   "score": pa.array(model.score(texts))})

    return keyed_texts(documents, "doc_id").mapInArrow(rate, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Labels of documents whose id falls in part 0 of 5 are held out, so that the
    scores of those documents measure the model.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(documents, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
