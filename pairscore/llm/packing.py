"""Pack tokenized documents into training sequences with next to no padding.

Documents arrive one after another.  Whole windows are cut off a document first;
its rest goes into one of the partly filled windows.  The sum-of-squares rule
chooses which: the one after which the squares of the numbers of windows at each
fill level add up to least.  That keeps the levels varied, so that later rests
find a window they complete.  Only the number of windows at each level is needed
for the choice, so it costs the same however many documents came before.

Every task packs its own documents.  What is still partly filled at its end is
joined end to end and cut again, and the very last rest is cut into lengths that
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import keyed_texts, text_slices
from pairscore.llm.tokens import read_vocabulary, token_ids

WINDOW = 2048
#: Sequences of one task are numbered from a multiple of this.
SEQUENCES_PER_TASK = 1 << 40
#: Tokens of finished sequences held before they are passed on.
OUTPUT_TOKENS = 1 << 19

SCHEMA = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


class Packer:
    """Windows of one task; finished sequences are lists of pieces ``(doc, start, ids, total)``."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window)]

    def choose(self, size: int) -> int:
        """The fill level, 0 for a new window, whose use adds least to the sum of squares."""
        levels = self.levels[:self.window - size + 1]
        reached = self.levels[size:self.window + 1]
        change = 2 * reached - 2 * levels + 2
        change[0] = 2 * reached[0] + 1
        change[-1] = 1 - 2 * levels[-1] if len(levels) > 1 else 0
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        # Of equal choices the fullest window is taken.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the sequences that this completes."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[start:start + self.window], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        level = self.choose(size)
        content = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        content.append((doc, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.window:
            yield content
        else:
            self.open[level + size].append(content)
            self.levels[level + size] += 1

    def finish(self) -> Iterator[list[tuple]]:
        """Join what is left and cut it into full windows, then into powers of two."""
        rest = [piece for level in self.open for content in level for piece in content]
        left = sum(len(piece[2]) for piece in rest)
        sequence: list[tuple] = []
        room = limit = self._next_length(left)
        for doc, start, ids, total in rest:
            while len(ids):
                taken = ids[:room]
                sequence.append((doc, start, taken, total))
                start, ids, room = start + len(taken), ids[len(taken):], room - len(taken)
                if not room:
                    yield sequence
                    left -= limit
                    sequence, room = [], self._next_length(left)
                    limit = room

    def _next_length(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(left.bit_length() - 1, 0)


def pack_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Cut and pack all documents; one row per piece of a document in a sequence.

    ``vocabulary`` is the text of a byte-level BPE file of the ``tokenizers``
    library.  ``ids`` holds the piece's token ids as little-endian unsigned
    32-bit numbers; ``start`` counts the document's ids before it, ``offset``
    the sequence's.  A missing or empty text is the end token alone.  Rows with
    equal ``doc_id`` are packed as documents of their own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = token_ids(shared.value), Packer(window)
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def sequences() -> Iterator[list[tuple]]:
            for part, content in text_slices(batches):
                ids, offsets = tokenizer.encode(part.column(1), content)
                for doc, start, end in zip(part.column(0).to_pylist(), offsets, offsets[1:]):
                    yield from packer.add(doc, ids[start:end])
            yield from packer.finish()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = zip(*rows)
            return pa.record_batch({
                "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64())})

        rows, held = [], 0
        for sequence in sequences():
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, ids.tobytes(), total, number, offset))
                offset += len(ids)
            number, held = number + 1, held + offset
            if held >= OUTPUT_TOKENS:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return keyed_texts(documents, "doc_id").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum per piece."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, read_vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
