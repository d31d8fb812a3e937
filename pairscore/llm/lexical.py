"""Exact ranked search for the documents that share the weightiest terms with a query.

Documents are indexed in blocks.  In a block every query term has a posting list, the
documents that hold it with the term's share of their score, and a sparse table that
answers for any stretch of documents what the greatest such share is.  The sum of these
answers bounds the score of every document in the stretch.

A search starts with the whole block and always goes on with the stretch that has the
highest bound.  It scores the document with the greatest single share and splits the
stretch there.  Once no bound reaches the k-th best score, nothing better is left.

Scores are whole numbers: rarer terms weigh more, repeats of a term count less and less,
and the terms of long documents count less.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import Texts, Words, as_bytes, find_runs, hash_words, keyed_texts, text_slices
from pairscore.llm.ranking import NO_KEY, Best, rank_best
from pairscore.sources.stages import materialize, new_run_dir

#: Bits of a document's place in its block, and postings after which a block is closed.
PLACE_BITS = 13
BLOCK_DOCUMENTS = 1 << PLACE_BITS
BLOCK_POSTINGS = 1 << 19
#: Stretches of so many documents are scored at once instead of being split.
SHORT = 256
#: Bytes of query texts that are searched for in one pass over the index.
QUERY_BYTES = 8 << 20

#: Mixes up places, so that equal shares are not always split at the first of them.
_SPREAD = 0x9E5
_UNSPREAD = pow(_SPREAD, -1, BLOCK_DOCUMENTS)

BLOCK = ("documents array<long>, lengths array<long>, terms array<int>, counts array<int>, "
         "places array<int>, repeats array<int>")


def _term_bytes() -> np.ndarray:
    """ASCII letters and digits, and all bytes of other characters."""
    inside = np.arange(256) >= 128
    inside[48:58] = inside[65:91] = inside[97:123] = True
    return inside


_TERM_BYTES = _term_bytes()


def find_terms(texts: Texts) -> tuple[np.ndarray, Words]:
    """Hashes of all terms, equal for spellings that differ in ASCII case only."""
    words = find_runs(texts, _TERM_BYTES[texts.data])
    return hash_words(texts, words), words


class Queries(NamedTuple):
    """Queries as sorted numbers of the distinct terms in ``terms``."""
    keys: list[int | None]
    terms: np.ndarray
    numbers: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[Row]) -> Queries:
        hashes, words = find_terms(as_bytes(pa.array([row.text for row in rows], pa.string())))
        terms, numbers = np.unique(hashes, return_inverse=True)
        return cls([row.key for row in rows], terms,
                   [np.unique(numbers[words.doc == n]) for n in range(len(rows))])


def index_documents(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents with the posting lists of ``terms``, one row per block."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        documents: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        postings: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            # Sorted by term and then by place; equal entries are repeats of a term.
            entries, repeats = np.unique(np.concatenate(postings), return_counts=True)
            present, counts = np.unique(entries >> PLACE_BITS, return_counts=True)
            columns = {"documents": (np.concatenate(documents), pa.int64()),
                       "lengths": (np.concatenate(lengths), pa.int64()),
                       "terms": (present, pa.int32()), "counts": (counts, pa.int32()),
                       "places": (entries & (BLOCK_DOCUMENTS - 1), pa.int32()),
                       "repeats": (repeats, pa.int32())}
            return pa.record_batch({name: pa.ListArray.from_arrays([0, len(values)],
                                                                   pa.array(values).cast(kind))
                                    for name, (values, kind) in columns.items()})

        for part, _ in text_slices(batches):
            for first in range(0, part.num_rows, BLOCK_DOCUMENTS):
                some = part.slice(first, BLOCK_DOCUMENTS)
                hashes, words = find_terms(as_bytes(some.column(1)))
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                wanted = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                if documents and (held + some.num_rows > BLOCK_DOCUMENTS
                                  or sum(map(len, postings)) > BLOCK_POSTINGS):
                    yield block()
                    documents, lengths, postings, held = [], [], [], 0
                documents.append(some.column(0).fill_null(NO_KEY).to_numpy())
                lengths.append(np.bincount(words.doc, minlength=some.num_rows))
                postings.append((at[wanted] << PLACE_BITS) + words.doc[wanted] + held)
                held += some.num_rows
        if documents:
            yield block()

    return texts.mapInArrow(index, BLOCK)


class Weights(NamedTuple):
    """What scores depend on besides the document itself."""
    terms: np.ndarray
    documents: int
    length: int


def weigh_terms(index: DataFrame, n_terms: int) -> Weights:
    """Weights of all terms, from how many documents hold them."""
    total = index.select(
        F.expr("aggregate(lengths, 0L, (n, length) -> n + if(length > 0, 1, 0))").alias("n"),
        F.expr("aggregate(lengths, 0L, (n, length) -> n + length)").alias("length")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(n_terms, np.int64)
    for term, documents in (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                            .groupBy("t.terms").agg(F.sum("t.counts")).collect()):
        held[term] = documents
    return Weights(np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1)))
                             for n in held.tolist()], np.int64), *total)


class Block:
    """The posting lists of a block with their sparse tables."""

    def __init__(self, documents: np.ndarray, lengths: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, places: np.ndarray, repeats: np.ndarray,
                 weights: Weights) -> None:
        self.documents, self.places = documents, places
        norm = 50 + 50 * lengths * weights.documents // max(weights.length, 1)
        repeats = repeats.astype(np.int64)
        self.shares = np.repeat(weights.terms[terms], counts) * (
            1_000_000_000 * repeats // (1000 * repeats + 20 * norm[places]))
        #: All lists one after the other, as ``term, place`` in one number.
        self.entries = (np.repeat(terms.astype(np.int64), counts) << PLACE_BITS) + places
        # Level n holds the greatest of 2**n shares from each on, with where it is.
        self.levels = [(self.shares << PLACE_BITS) + places * _SPREAD % BLOCK_DOCUMENTS]
        step = 1
        while 2 * step <= (counts.max() if len(counts) else 0):
            last = self.levels[-1]
            self.levels.append(np.maximum(last[:-step], last[step:]))
            step *= 2
        # The levels lose their ends, so they are stored in one array with their starts.
        self.first = np.cumsum([0, *map(len, self.levels)])[:-1]
        self.table = np.concatenate(self.levels)
        del self.levels

    def greatest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The greatest share in each range of postings, with its place; 0 for empty ranges."""
        size = ends - starts
        found = np.zeros(len(size), np.int64)
        some = np.flatnonzero(size)
        starts, ends, size = starts[some], ends[some], size[some]
        level = np.frexp(size)[1] - 1
        first = self.first[level]
        found[some] = np.maximum(self.table[first + starts],
                                 self.table[first + ends - (1 << level)])
        return found

    def search(self, terms: np.ndarray, query: int, best: Best) -> None:
        """Offer ``best`` every document that may belong to the query's result."""
        base = terms.astype(np.int64) << PLACE_BITS
        stretches: list[tuple] = []

        def add(low: int, high: int, starts: np.ndarray, ends: np.ndarray) -> None:
            if low < high:
                greatest = self.greatest(starts, ends)
                bound = int((greatest >> PLACE_BITS).sum())
                if bound and bound >= best.least(query):
                    heapq.heappush(stretches, (-bound, low, high, starts, ends, greatest))

        add(0, len(self.documents), np.searchsorted(self.entries, base),
            np.searchsorted(self.entries, base + len(self.documents)))
        while stretches:
            bound, low, high, starts, ends, greatest = heapq.heappop(stretches)
            if -bound < best.least(query):
                return
            if high - low <= SHORT:
                size = ends - starts
                at = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
                # Scores stay far below 2**53, so sums of floating-point numbers are exact.
                scores = np.bincount(self.places[at] - low, self.shares[at], high - low)
                best.offer(query, scores.astype(np.int64), self.documents[low:high])
                continue
            place = int(greatest.max()) * _UNSPREAD % BLOCK_DOCUMENTS
            middle = np.searchsorted(self.entries, base + place)
            holds = middle < ends
            holds[holds] = self.places[middle[holds]] == place
            score = self.shares[middle[holds]].sum(keepdims=True)
            best.offer(query, score, self.documents[place:place + 1])
            add(low, place, starts, middle)
            add(place + 1, high, middle + holds, ends)


def search_index(index: DataFrame, queries: Queries, weights: Weights, k: int) -> DataFrame:
    """``query, doc_id, score``: the k best documents of each task for every query."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = Best(len(queries.keys), k, above=0)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(*[column[row].values.to_numpy() for column in batch.columns], weights)
                for number, terms in enumerate(queries.numbers):
                    block.search(terms, number, best)
        query, doc, score = best.found()
        yield pa.record_batch({
            "query": pa.array([queries.keys[n] for n in query], pa.int64()),
            "doc_id": pa.array(doc, mask=doc == NO_KEY), "score": pa.array(score)})

    return index.mapInArrow(search, "query long, doc_id long, score long")


def in_portions(queries: DataFrame, size: int = QUERY_BYTES) -> Iterator[list[Row]]:
    """Rows ``key, text`` in lists of about ``size`` bytes of text."""
    rows, held = [], 0
    for row in queries.toLocalIterator():
        rows.append(row)
        held += len(row.text) + 100
        if held > size:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def rank_documents(documents: DataFrame, queries: DataFrame, query_key: str = "item_id",
                   k: int = 50) -> DataFrame:
    """``query_key, rank, doc_id, score``: the k documents with the highest score for each query.

    Terms are runs of letters, digits and non-ASCII characters, without regard to
    ASCII case.  Equal scores are ordered by ``doc_id``; a missing one comes last.
    Documents and queries without terms, and documents that share no term that
    weighs anything, take no part.  Queries with one key are one query with the terms of all;
    documents with one ``doc_id`` are ranked each on its own.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "lexical")
    texts = keyed_texts(documents, "doc_id")
    asked = keyed_texts(queries, query_key).groupBy("key").agg(
        F.concat_ws(" ", F.collect_set("text")).alias("text"))
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for number, rows in enumerate(in_portions(asked)):
        portion = Queries.of(rows)
        index = materialize(index_documents(texts, portion.terms), f"{folder}/index-{number}")
        weights = weigh_terms(index, len(portion.terms))
        part = materialize(search_index(index, portion, weights, k), f"{folder}/found-{number}")
        found = part if number == 0 else found.unionAll(part)
    return rank_best(found.withColumnRenamed("query", query_key), query_key, "doc_id", k)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
