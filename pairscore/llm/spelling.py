"""Group spelling variants: words that differ by one letter from a much more frequent one.

Words that differ by one inserted, deleted or replaced letter agree in the first half
or in the second half of the word that is searched for.  So each half is matched
exactly and the search goes on across the other half, where it allows one difference.

The words of a task form one text, which an FM-index makes searchable: the places where
a string occurs are a range of ranks in the sorted order of the text's suffixes, and the
range of a string with one more letter follows from it by counting.  The first half is
matched in an index that is read forwards, the second half in one that is read backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators.joins import join_small
from pairscore.sources.stages import materialize, new_run_dir

#: Letters of a word: ASCII and those of Latin-1, of which each is one byte there.
LETTERS = "A-Za-zÀ-ÿ"
#: Shorter or rarer words take no part.
MIN_LENGTH = 6
MIN_COUNT = 5
#: A variant's form is at least this many times as frequent.
MORE_FREQUENT = 5
#: Letters that both words of a pair share at one of their ends; half of ``MIN_LENGTH``.
SHARED = MIN_LENGTH // 2
#: Words in one index, and words searched for at once.
INDEX_WORDS = 50_000
SEARCHED_WORDS = 10_000

_ONES = np.uint64(0x0101010101010101)
_SEVENS = np.uint64(0x7F7F7F7F7F7F7F7F)
_BEFORE = (np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8))) - np.uint64(1)


class WordIndex:
    """An FM-index of distinct words in which strings grow at their ends."""

    def __init__(self, words: list[str]) -> None:
        # Words are stored backwards, as an FM-index extends strings at their front.
        text = np.roll(np.frombuffer("".join(f"{word}\0" for word in words).encode("latin-1"),
                                     np.uint8)[::-1], -1)
        self.n_words = len(words)
        breaks = np.flatnonzero(text == 0)
        self.order = _sort_suffixes(text, breaks)
        self.starts = np.concatenate([[0], breaks[:-1] + 1])
        #: The letter before each suffix, in the order of the suffixes; 0 before a whole word.
        self.before = text[self.order - 1]
        self.whole = np.flatnonzero(self.before == 0)
        self.letters = np.unique(text[text > 0])
        # For each letter, where suffixes that begin with it start, plus how often it occurs
        # before each eighth place; what lies between is counted in the eight letters themselves.
        padded = np.concatenate([self.before, np.zeros(8 - len(text) % 8, np.uint8)])
        self.eights = padded.view("<u8")
        self.row = np.zeros(256, np.int64)
        self.row[self.letters] = np.arange(len(self.letters)) * len(self.eights)
        self.counts = np.empty((len(self.letters), len(self.eights)), np.int32)
        start = self.n_words
        for letter, counts in zip(self.letters, self.counts):
            found = (padded == letter).reshape(-1, 8).sum(axis=1)
            total = np.cumsum(found)
            counts[:] = start + total - found
            start += total[-1]
        self.counts = self.counts.ravel()

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of strings with one more letter each."""
        known = np.zeros(256, bool)
        known[self.letters] = True
        row, pattern = self.row[letters], letters.astype(np.uint64) * _ONES
        found = []
        for place in (low, high):
            differ = self.eights[place >> 3] ^ pattern
            # The highest bit of each byte that is equal, of those before the place.
            equal = ~(((differ & _SEVENS) + _SEVENS) | differ | _SEVENS) & _BEFORE[place & 7]
            found.append(np.where(known[letters],
                                  self.counts[row + (place >> 3)] + np.bitwise_count(equal), 0))
        return found[0], found[1]

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which range goes on with which letter; each pair once."""
        short = np.flatnonzero(high - low <= len(self.letters))
        size = (high - low)[short]
        at = np.arange(size.sum()) + np.repeat(low[short] - np.cumsum(size) + size, size)
        read = np.unique((np.repeat(short, size) << 8) + self.before[at])
        long = np.flatnonzero(high - low > len(self.letters))
        tried = (np.repeat(long, len(self.letters)) << 8) + np.tile(self.letters, len(long))
        both = np.concatenate([read[read & 255 > 0], tried])
        return both >> 8, both & 255

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ranges hold a word that ends there, and that word's number."""
        first = self.whole[np.minimum(np.searchsorted(self.whole, low), self.n_words - 1)]
        found = np.flatnonzero((low <= first) & (first < high))
        start = self.order[first[found]]
        return found, self.n_words - 1 - np.searchsorted(self.starts, start)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``searched, indexed`` of words that differ by one letter after the first ``exact``."""
        text = np.frombuffer("".join(f"{word}\0" for word in words).encode("latin-1"), np.uint8)
        last = np.flatnonzero(text == 0)
        at = np.concatenate([[0], last[:-1] + 1])
        query = np.arange(len(words))
        half = at + exact
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.n_words)
        # First the exact part; queries whose part is complete wait for the others.
        ready: list[tuple] = []
        while len(query):
            done = at == half[query]
            ready.append((query[done], at[done], low[done], high[done]))
            query, at, low, high = (values[~done] for values in (query, at, low, high))
            low, high = self.extend(text[at], low, high)
            query, at, low, high = (values[low < high] for values in (query, at + 1, low, high))
        query, at, low, high = (np.concatenate(values) for values in zip(*ready))
        same = np.ones(len(query), bool)
        pairs: list[np.ndarray] = []
        while len(query):
            # Words that differ already and are complete.
            ended = (at == last[query]) & ~same
            found, word = self.whole_words(low[ended], high[ended])
            pairs.append((query[ended][found] << 32) + word)
            query, at, low, high, same = (v[~ended] for v in (query, at, low, high, same))
            going = at < last[query]
            steps = [(query[going], at[going] + 1, *self.extend(text[at[going]], low[going], high[going]),
                      same[going])]
            # A letter of the searched word is missing.
            skip = same & going
            steps.append((query[skip], at[skip] + 1, low[skip], high[skip], np.zeros(skip.sum(), bool)))
            # Another letter stands before or instead of the next one.
            still = np.flatnonzero(same)
            of, letter = self.following(low[still], high[still])
            of = still[of]
            more, upto = self.extend(letter, low[of], high[of])
            steps.append((query[of], at[of], more, upto, np.zeros(len(of), bool)))
            other = going[of] & (letter != text[at[of]])
            steps.append((query[of][other], at[of][other] + 1, more[other], upto[other],
                          np.zeros(other.sum(), bool)))
            query, at, low, high, same = (np.concatenate(values) for values in zip(*steps))
            query, at, low, high, same = (v[low < high] for v in (query, at, low, high, same))
        found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return found >> 32, found & 0xFFFFFFFF


def _sort_suffixes(text: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The order of all suffixes up to the next break; equal ones stay in text order."""
    left = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(text))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(len(text), np.uint64)
    for n in range(8):
        key = (key << np.uint64(8)) + np.where(left > n, padded[n:n + len(text)], 0).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(key, kind="stable")
        if width >= left.max():
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        after = np.where(left > width, rank[np.minimum(np.arange(len(text)) + width, len(text) - 1)] + 1, 0)
        key = rank * (len(text) + 1) + after
        width *= 2


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each long enough and frequent enough word occurs; A-Z count as a-z."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.col("word")
    return (documents.select(F.explode(F.regexp_extract_all(
        "text", F.lit(f"([{LETTERS}]{{{MIN_LENGTH},}})"))).alias("word"))
        .select(F.when(F.lower(word) != word, F.translate(word, upper, upper.lower()))
                .otherwise(word).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word, near, near_n``: all pairs of distinct words that differ by one letter.

    Words are compared with those that begin or end alike.  Where very many do, they are
    dealt into several indexes, and each word is searched for in all of these.
    """
    ends = words.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("word")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("word")))).alias("end")
    ).select("n", "end.*").withColumn("shared", F.substring("word", 1, SHARED))
    keys = ["backwards", "shared"]
    crowded = materialize(ends.groupBy(*keys).count().where(F.col("count") > INDEX_WORDS).select(
        *keys, F.ceil(F.col("count") / INDEX_WORDS).alias("parts")), f"{folder}/crowded")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (join_small(ends, crowded, keys, "left")
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
             .withColumn("indexed", F.col("part") == F.pmod(F.xxhash64("word"), parts)))
    count = 1 + 2 * words.count() // INDEX_WORDS
    keys.append("part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, keys):
            backwards = rows["backwards"].to_numpy()
            for side in np.unique(backwards):
                some = rows.filter(pa.array(backwards == side))
                indexed = some.filter(some["indexed"])
                targets, counts = indexed["word"].to_pylist(), indexed["n"].to_numpy()
                if not targets:
                    continue
                index = WordIndex(targets)
                for first in range(0, len(some), SEARCHED_WORDS):
                    wanted = some["word"][first:first + SEARCHED_WORDS].to_pylist()
                    length = np.array([len(word) for word in wanted])
                    one, two = index.near(wanted, length - length // 2 if side else length // 2)
                    turn = slice(None, None, -1 if side else 1)
                    yield pa.record_batch({
                        "word": pa.array([wanted[n][turn] for n in one], pa.string()),
                        "near": pa.array([targets[n][turn] for n in two], pa.string()),
                        "near_n": pa.array(counts[two], pa.int64())})

    return (dealt.select("word", "n", "indexed", *keys).repartition(count, *keys)
            .sortWithinPartitions(*keys).mapInArrow(search, "word string, near string, near_n long")
            .repartition("word").distinct())


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``INDEX_WORDS`` that never divide a group."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if sum(map(len, held)) >= INDEX_WORDS:
            last = {key: held[-1][key][-1] for key in keys}
            same = np.logical_and.reduce([
                np.array([value == last[key] for value in table[key]]) for key in keys])
            n = int(same.sum())
            held.append(table.slice(0, n))
            if n < len(table):
                yield pa.concat_tables(held)
                held = []
            table = table.slice(n)
        if len(table):
            held.append(table)
    if held:
        yield pa.concat_tables(held)


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with its more frequent spelling.

    ``form`` is the most frequent word that differs by one letter, the smallest of equally
    frequent ones, if it occurs ``MORE_FREQUENT`` times as often; else it is null.
    ``root`` is where the forms of forms end.  ``n_near`` counts all words that differ by
    one letter.  Missing texts have no words.
    """
    folder = new_run_dir(documents.sparkSession, "spelling")
    words = materialize(count_words(documents), f"{folder}/words")
    best = near_words(words, folder).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= MORE_FREQUENT * F.col("n")
    found = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.n")).alias("form_n")), f"{folder}/forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step doubles the length of the chains that are followed.  Every form is several
    # times as frequent as its word, so chains are short.
    step = 0
    while True:
        roots = materialize(roots, f"{folder}/roots-{step}")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        if further.where("next is not null").isEmpty():
            break
        roots, step = further.select("word", F.coalesce("next", "root").alias("root")), step + 1
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
