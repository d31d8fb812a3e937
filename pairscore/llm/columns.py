"""Texts of Arrow batches as flat byte arrays, for NumPy work on whole batches.

Operators that need more than Spark's built-in functions receive Arrow batches
(``mapInArrow``).  These helpers view the text column of a batch as one byte
array with document offsets, so words, shingles and n-grams of thousands of
documents are found by a few array operations instead of a loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer document is handled alone, whole.
SLICE_BYTES = 1 << 20

SHINGLE_WORDS = 5

_MIX = [np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]
_BASE = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """UTF-8 bytes of some documents and where each of them starts and ends."""
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words and the document that each belongs to."""
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def keyed_texts(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Two columns ``key, text``; a missing text is an empty one."""
    return df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch],
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``slice_bytes`` of text each."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < len(total):
            before = total[first - 1] if first else 0
            last = max(int(np.searchsorted(total, before + slice_bytes, "right")), first + 1)
            part = batch.slice(first, last - first)
            yield part, as_bytes(part.column(batch.schema.get_field_index("text")))
            first = last


def as_bytes(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def find_words(texts: Texts) -> Words:
    """Runs of bytes other than space and the control characters 9 to 13."""
    return find_runs(texts, (texts.data != 32) & ((texts.data < 9) | (texts.data > 13)))


def find_runs(texts: Texts, inside: np.ndarray) -> Words:
    """Runs of the bytes marked as ``inside``, none of which crosses the end of a text."""
    data, offsets = texts
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; upper-case ASCII letters may share their lower case's."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """64-bit hashes of words, equal for spellings that differ in ASCII case only."""
    return hash_ranges(texts, words, fold_case=True)


def hash_ranges(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges."""
    size = 1 << max(int(len(texts.data)).bit_length(), 20)
    up, down = _powers(size)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[texts.data] * up[:len(texts.data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def hash_shingles(hashes: np.ndarray, doc: np.ndarray, n_docs: int,
                  size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in text order, with their documents.

    A document of fewer words has one shingle, its whole sequence; a document
    without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.bincount(doc, minlength=n_docs)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    n = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for j in range(size):
        rolled += hashes[j:j + n] * factors[j]
    whole = doc[:n] == doc[size - 1:size - 1 + n]
    found, owner = rolled[whole], doc[:n][whole]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            value = np.full(len(short), length, np.uint64)
            for j in range(length):
                value += hashes[first[short] + j] * factors[j]
            found, owner = np.concatenate([found, value]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return mix(found[order]), owner[order]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and offsets per document."""
    words = find_words(texts)
    n_docs = len(texts.offsets) - 1
    found, owner = hash_shingles(hash_words(texts, words), words.doc, n_docs)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(n_docs + 1))


def sum_per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between offsets; 0 where a document has none."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
