"""Joins against small per-group tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped to every task.  Per-group
# tables (one row per decade, a stop list) stay far below it; above it the
# join shuffles both sides and adaptive execution may still re-plan it.
BROADCAST_MAX_ROWS = 2_000_000
# Rows may hold long words, so their size is bounded as well.
BROADCAST_MAX_BYTES = 256 << 20

# Bits of a sieve: 32 for each of its rows, but no more than 64 MB in all.
SIEVE_BITS_PER_ROW = 32
SIEVE_MAX_BITS = 1 << 29
_BLOCK = 4096 * 8  # bits of one bitmap
_PIECE = 64  # bytes of a bitmap that travel and are looked up together


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
             max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Measure a small, already materialized table; that is cheap there.

    A value counts as its length as text plus 16 bytes.
    """
    width = F.lit(0)
    for name in df.columns:
        width = width + 16 + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    known_small: bool | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` is small.

    ``known_small`` passes a decision already proven elsewhere (for example
    a table with no more rows than one that was measured); otherwise the
    table is measured.
    """
    small = is_small(df, max_rows) if known_small is None else known_small
    return F.broadcast(df) if small else df


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str],
               how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
               known_small: bool | None = None) -> DataFrame:
    """Join ``big`` with a table expected to be small, broadcasting it if it is."""
    return big.join(maybe_broadcast(small, max_rows, known_small), on, how)


def join_unique(big: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join ``big`` with a written table that holds each key once.

    Such a table spreads evenly over the tasks, so where it is large each task can hash
    its share, and ``big`` need not be sorted.  A small table is left to the optimizer.
    """
    return big.join(table if is_small(table) else table.hint("shuffle_hash"), on)


def sieve(big: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop most rows of ``big`` that have no partner in ``wanted``, and none that has one.

    For a join whose sides are both too large to broadcast: every task gets a bitmap of
    the hashed keys of ``wanted``, so that rows without a partner are mostly not
    shuffled.  A few pass by chance, more of them where the bitmap is at its largest size.
    """
    bits = min(SIEVE_MAX_BITS, max(_BLOCK, wanted.count() * SIEVE_BITS_PER_ROW))
    spot = F.pmod(F.xxhash64(*on), F.lit(bits))
    blocks = (wanted.select(spot.alias("_spot"))
              .groupBy(F.floor(F.col("_spot") / _BLOCK).alias("_block"))
              .agg(F.bitmap_construct_agg(F.col("_spot") % _BLOCK).alias("_bitmap")))
    per_block = _BLOCK // 8 // _PIECE
    pieces = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(per_block - 1))).alias("_n")).select(
        (F.col("_block") * per_block + F.col("_n")).alias("_piece"),
        F.substring("_bitmap", F.col("_n") * _PIECE + 1, F.lit(_PIECE)).alias("_bits"))
    bit = F.pmod(spot, F.lit(_PIECE * 8)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (big.join(F.broadcast(pieces), F.floor(spot / (_PIECE * 8)) == F.col("_piece"))
            .where(F.getbit(byte.cast("bigint"), bit % 8) == 1).select(*big.columns))
