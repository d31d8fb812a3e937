"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document makes up little of it, so comparing whole
documents finds nothing.  Items are therefore partitioned by size, and for each
size class documents are read in overlapping windows of about twice that size:
an item that a document contains fills a good part of some window.  Windows and
items are compared by MinHash; a window that shares a minimum with an item is a
candidate.  Candidates are verified by the exact share of the item's shingles
that the whole document contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import (as_bytes, find_words, hash_shingles, hash_words, keyed_texts, mix,
                                   shingle_sets, text_slices)

MIN_CONTAINMENT = 0.75
#: A contained item fills a fifth of some window, or a seventh when a quarter of it is
#: changed.  The chance that none of so many minima agrees is then below one in 10,000.
MINIMA = 64
#: Shingles in the smallest blocks; size classes double from here.
SMALLEST = 4
#: Bytes of text handled at once.
SLICE_BYTES = 1 << 18
#: Items that are searched together; more are searched in several passes.
ITEMS_PER_PASS = 20_000


@dataclass(frozen=True)
class ItemIndex:
    """MinHash values of a bounded set of items, by size class, and their shingles."""
    ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray
    #: For each size class the sorted minima and the item of each.
    classes: dict[int, tuple[np.ndarray, np.ndarray]]


def minima_of(hashes: np.ndarray) -> np.ndarray:
    """``MINIMA`` independent hashes of every shingle, one row each."""
    seeds = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
    values = hashes[None, :] * seeds[:, None]
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    # The last bits name the hash function, so that minima of different ones never agree.
    return (values & ~np.uint64(MINIMA - 1)) | np.arange(MINIMA, dtype=np.uint64)[:, None]


def size_class(count: int) -> int:
    """How often ``SMALLEST`` doubles until a block holds the item and some added words."""
    return max(int(np.ceil(np.log2(max(1.25 * count, 1) / SMALLEST))), 0)


def index_items(ids: list[int], texts: list[str | None]) -> ItemIndex:
    """Index items; those without words are contained in nothing."""
    shingles, offsets = shingle_sets(as_bytes(pa.array(texts, pa.string())))
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item in range(len(ids)):
        own = shingles[offsets[item]:offsets[item + 1]]
        if len(own):
            found.setdefault(size_class(len(own)), []).append((minima_of(own).min(axis=1), item))
    classes = {}
    for size, members in found.items():
        values = np.concatenate([minima for minima, _ in members])
        items = np.repeat([item for _, item in members], MINIMA)
        order = np.argsort(values, kind="stable")
        classes[size] = values[order], items[order]
    return ItemIndex(np.array(ids, np.int64), shingles, offsets, classes)


def candidates(index: ItemIndex, shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Pairs ``document, item`` where a window of the document shares a minimum with the item.

    Blocks of the smallest size that any item needs are taken first; two neighbours make a block of
    the next size, and any two neighbours of a size make a window.
    """
    if not index.classes:
        return np.zeros((0, 2), np.int64)
    position = np.arange(len(shingles)) - np.searchsorted(owner, owner)
    starts = np.flatnonzero(position % (SMALLEST << min(index.classes)) == 0)
    minima = np.minimum.reduceat(minima_of(shingles), starts, axis=1)
    doc, pairs = owner[starts], []
    for size in range(min(index.classes), max(index.classes) + 1):
        if size in index.classes:
            values, items = index.classes[size]
            # A window is a block and the next one of the same document.
            least = np.minimum(minima, np.where(doc == np.roll(doc, -1), np.roll(minima, -1, 1),
                                                minima))
            first = np.searchsorted(values, least)
            last = np.searchsorted(values, least, "right")
            _, block = np.nonzero(last > first)
            hits = last[last > first] - first[last > first]
            at = np.repeat(first[last > first] - np.cumsum(hits) + hits, hits)
            pairs.append(np.column_stack([np.repeat(doc[block], hits),
                                          items[at + np.arange(len(at))]]))
        number = np.arange(len(doc)) - np.searchsorted(doc, doc)
        merged = np.flatnonzero(number % 2 == 0)
        minima, doc = np.minimum.reduceat(minima, merged, axis=1), doc[merged]
    return np.unique(np.concatenate(pairs), axis=0)


def find_items(documents: DataFrame, items: DataFrame, item_key: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, containment`` of every item that a document contains.

    Contained means that at least 0.75 of the item's distinct five-word shingles
    occur in the document; an item of fewer words is one shingle, found only in
    documents that consist of it.  Missing and empty texts contain nothing and are
    contained nowhere.  Repeated rows give repeated results.  Items are searched in
    passes of at most ``ITEMS_PER_PASS``, so what is sent to the tasks stays small.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, containment double"
    texts = keyed_texts(documents, "doc_id")
    rows = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).alias("key"), F.col(item_text).alias("text")).toLocalIterator()
    found, part = None, []
    for row in rows:
        part.append(row)
        if len(part) == ITEMS_PER_PASS:
            found = _union(found, _search(texts, part, schema))
            part = []
    if part or found is None:
        found = _union(found, _search(texts, part, schema) if part
                       else spark.createDataFrame([], schema))
    return found


def _union(before: DataFrame | None, more: DataFrame) -> DataFrame:
    return more if before is None else before.unionAll(more)


def _search(texts: DataFrame, items: list, schema: str) -> DataFrame:
    index = index_items([row.key for row in items], [row.text for row in items])
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part, texts in text_slices(batches, SLICE_BYTES):
            words = find_words(texts)
            shingles, owner = hash_shingles(hash_words(texts, words), words.doc, part.num_rows)
            if not len(shingles):
                continue
            rows = []
            for doc, item in candidates(index, shingles, owner):
                own = index.shingles[index.offsets[item]:index.offsets[item + 1]]
                first, last = np.searchsorted(owner, [doc, doc + 1])
                share = np.isin(own, shingles[first:last]).mean()
                if share >= MIN_CONTAINMENT:
                    rows.append((part.column(0)[int(doc)].as_py(), int(index.ids[item]),
                                 float(share)))
            if rows:
                doc_ids, item_ids, shares = zip(*rows)
                yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()),
                                       "item_id": pa.array(item_ids, pa.int64()),
                                       "containment": pa.array(shares, pa.float64())})

    return texts.mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the contained share."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
