"""Pack whole documents into as few training sequences as possible.

A sequence has room for so many tokens, documents and so much attention cost, the
sum of the squares of its documents' lengths.  Documents are placed from the
longest to the shortest (vector best fit): of the sequences that have room in every
respect, each goes into the one where the least room is left afterwards, measured
as the length of the weighted vector of what remains.  Only documents longer than
a sequence are cut.

Every task packs its own documents, a bounded number of tokens at a time.  Sequences
that did not fill up are taken apart and packed again with the documents that follow,
and what is left at the ends of all tasks is packed once more together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import keyed_texts, text_slices
from pairscore.llm.tokens import read_vocabulary, token_ids
from pairscore.sources.stages import materialize, new_run_dir

#: Tokens that a task packs at a time.
GROUP_TOKENS = 1 << 22
#: Sequences filled to this share are finished; others are packed again while there is more to pack.
FULL = 0.998
#: Sequences of one task are numbered from a multiple of this.
SEQUENCES_PER_TASK = 1 << 40

SCHEMA = ("doc_id long, piece int, start long, ids binary, sequence_id long, offset long, "
          "finished boolean")


class Limits(NamedTuple):
    """What a sequence has room for, and how much each kind of room left over weighs.

    By default documents and attention have all the room that ``tokens`` can need,
    so the number of sequences is as low as the tokens allow.
    """
    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class Piece(NamedTuple):
    doc: int | None
    number: int
    start: int
    ids: np.ndarray


def best_fit(lengths: np.ndarray, limits: Limits = Limits()) -> np.ndarray:
    """The sequence of each piece, numbered from 0; a piece that no limit allows is alone."""
    capacity = np.array(limits[:3], float)
    scale = np.array(limits.weights) / capacity
    room = np.empty((len(lengths), 3))
    used = 0
    chosen = np.empty(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = float(lengths[at])
        left = room[:used] - (length, 1.0, length * length)
        waste = np.square(left * scale).sum(axis=1)
        waste[left.min(axis=1) < 0] = np.inf
        best = int(waste.argmin()) if used else 0
        if used and waste[best] < np.inf:
            room[best] = left[best]
        else:
            best, used = used, used + 1
            room[best] = capacity - (length, 1.0, length * length)
        chosen[at] = best
    return chosen


def pack_pieces(pieces: Iterator[Piece], limits: Limits,
                last: bool) -> Iterator[tuple[list[Piece], bool]]:
    """Sequences and whether each is finished; with ``last`` all are."""
    held: list[Piece] = []
    tokens = 0

    def pack(keep: int) -> Iterator[tuple[list[Piece], bool]]:
        """Finished sequences; of the others, the emptiest stay held, up to ``keep`` tokens."""
        nonlocal held, tokens
        lengths = np.array([len(piece.ids) for piece in held], np.int64)
        chosen = best_fit(lengths, limits)
        fill = np.bincount(chosen, lengths).astype(np.int64)
        emptiest = np.argsort(fill, kind="stable")
        again = np.zeros(len(fill), bool)
        again[emptiest] = (np.cumsum(fill[emptiest]) <= keep) & (
            fill[emptiest] < FULL * limits.tokens)
        sequences: list[list[Piece]] = [[] for _ in fill]
        for piece, sequence in zip(held, chosen.tolist()):
            sequences[sequence].append(piece)
        held = [piece for n in np.flatnonzero(again) for piece in sequences[n]]
        tokens = int(fill[again].sum())
        yield from ((sequences[n], True) for n in np.flatnonzero(~again))

    for piece in pieces:
        held.append(piece)
        tokens += len(piece.ids)
        if tokens >= GROUP_TOKENS:
            yield from pack(GROUP_TOKENS // 2)
    if held:
        yield from pack(0 if last else GROUP_TOKENS // 2)
    # What stays held has not found its sequence yet, so each piece is handed on alone.
    yield from (([piece], False) for piece in held)


def cut(doc: int | None, ids: np.ndarray, window: int) -> Iterator[Piece]:
    for number, start in enumerate(range(0, len(ids), window)):
        yield Piece(doc, number, start, ids[start:start + window])


def _packed(pieces: Iterator[Piece], limits: Limits, last: bool) -> Iterator[pa.RecordBatch]:
    """Rows of ``SCHEMA``; the two passes number their sequences upwards and downwards from 0."""
    number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    rows: list[tuple] = []
    held = 0

    def table() -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, (
            pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()))],
            [column.split()[0] for column in SCHEMA.split(", ")])

    for sequence, finished in pack_pieces(pieces, limits, last):
        offset = 0
        for piece in sequence:
            rows.append((piece.doc, piece.number, piece.start, piece.ids.tobytes(),
                         -1 - number if last else number, offset, finished))
            offset += len(piece.ids)
        number, held = number + 1, held + offset
        if held >= GROUP_TOKENS // 8:
            yield table()
            rows, held = [], 0
    if rows:
        yield table()


def pack_whole_documents(documents: DataFrame, vocabulary: str,
                         limits: Limits = Limits()) -> DataFrame:
    """``doc_id, piece, start, ids, sequence_id, offset``: where each document's tokens lie.

    ``vocabulary`` is the text of a file of the ``tokenizers`` library; every document
    ends with an end token.  ``ids`` are little-endian unsigned 32-bit numbers,
    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's.  A missing or empty text is the end token alone.  Rows with equal or
    missing ``doc_id`` are documents of their own; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(shared.value)

        def pieces() -> Iterator[Piece]:
            for part, content in text_slices(batches):
                ids, offsets = tokenizer.encode(part.column(1), content)
                for doc, start, end in zip(part.column(0).to_pylist(), offsets, offsets[1:]):
                    yield from cut(doc, ids[start:end], limits.tokens)

        yield from _packed(pieces(), limits, last=False)

    def pack_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(row["doc_id"], row["piece"], row["start"], np.frombuffer(row["ids"], "<u4"))
                  for batch in batches for row in batch.to_pylist())
        yield from _packed(pieces, limits, last=True)

    packed = materialize(keyed_texts(documents, "doc_id").mapInArrow(pack, SCHEMA),
                         f"{new_run_dir(documents.sparkSession, 'best-fit')}/packed")
    rest = packed.where("not finished")
    tokens = rest.agg(F.sum(F.octet_length("ids") / 4)).first()[0] or 0
    together = rest.repartition(1 + int(tokens) // (4 * GROUP_TOKENS)).mapInArrow(pack_rest, SCHEMA)
    return packed.where("finished").unionAll(together).drop("finished")


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in sequences of 4096 tokens, with a checksum per piece."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_whole_documents(documents, read_vocabulary("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
