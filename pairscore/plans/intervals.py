"""How far each score depends on which records happen to be in the corpus.

The corpus is resampled many times at once (Poisson bootstrap): in each resampling a
record counts a random number of times, on average once.  The numbers follow from a hash
of the record's key, so they are the same on every run and in every task.  They are drawn
anew wherever they are needed: only narrow records are shuffled, and each task adds up the
resampled counts of its pairs or words before any vector leaves it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators.joins import join_small
from pairscore.plans.stages import corpus_run
from pairscore.plans.run import CollocationRun
from pairscore.sources.stages import materialize

RESAMPLINGS = 200
#: Share of the resampled scores below the interval, and as many above it.
TAIL = 0.05
#: More repeats of one record are rarer than one in a million.
MOST_REPEATS = 9
#: Vectors are worked on for so many rows at a time, which bounds a task's memory.
ROWS_AT_ONCE = 500


def hashed(values: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """XXH64 of whole numbers of 4 or 8 bytes, as ``xxhash64`` gives it for columns."""
    one, two, three, four, five = (np.uint64(prime) for prime in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def rotate(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    found = seeds + (five + np.uint64(size))
    if size == 8:
        found = rotate(found ^ (rotate(values * two, 31) * one), 27) * one + four
    else:
        found = rotate(found ^ (values * one), 23) * two + three
    for bits, prime in ((33, two), (29, three)):
        found ^= found >> np.uint64(bits)
        found *= prime
    found ^= found >> np.uint64(32)
    return found


def repeats(keys: np.ndarray, resamplings: int, seed: int) -> np.ndarray:
    """How often each record counts in each resampling: Poisson numbers with mean 1."""
    of_keys = hashed(keys.astype(np.int64).view(np.uint64), np.full(1, 42, np.uint64), 8)
    numbers = hashed(np.arange(1, resamplings + 1, dtype=np.uint64), of_keys[:, None], 4)
    numbers = hashed(np.full(1, seed & 0xFFFFFFFF, np.uint64), numbers, 4) >> np.uint64(1)
    found, below = np.zeros(numbers.shape, np.uint8), 0.0
    for n in range(MOST_REPEATS):
        below += math.exp(-1) / math.factorial(n)
        found += numbers >= np.uint64(int(below * 2**63))
    return found


def packed(vectors: np.ndarray) -> pa.Array:
    """Each vector of whole numbers as bytes, in the narrowest type that holds it."""
    most = vectors.max(axis=1, initial=0)
    kinds = np.array(["<u1", "<u2", "<u4", "<f8"])[np.searchsorted([2.0**8, 2.0**16, 2.0**32], most, "right")]
    return pa.array([row.astype(kind).tobytes() for row, kind in zip(vectors, kinds.tolist())], pa.binary())


def unpacked(column: pa.Array, resamplings: int) -> np.ndarray:
    kinds = {resamplings: "<u1", 2 * resamplings: "<u2", 4 * resamplings: "<u4", 8 * resamplings: "<f8"}
    vectors = np.empty((len(column), resamplings))
    for n, value in enumerate(column.to_pylist()):
        vectors[n] = np.frombuffer(value, kinds[len(value)])
    return vectors


def sum_sorted(rows: DataFrame, keys: list[str], vectors: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``keys, counts``: in each task, the sum of the ``vectors`` of all rows with equal keys."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key of a batch may go on in the next one, so its sum is kept back.
        held, last = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                names, values = part.select(keys), vectors(part)
                if held is not None:
                    names = pa.concat_batches([held, names])
                    values = np.vstack([last, values])
                new = np.ones(len(values), bool)
                new[1:] = np.logical_or.reduce([
                    pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                    for column in names.columns])
                starts = np.flatnonzero(new)
                sums, names = np.add.reduceat(values, starts, axis=0), names.take(pa.array(starts))
                held, last = names.slice(len(starts) - 1), sums[-1:]
                if len(starts) > 1:
                    yield pa.record_batch([*names.slice(0, len(starts) - 1).columns, packed(sums[:-1])],
                                          [*keys, "counts"])
        if held is not None:
            yield pa.record_batch([*held.columns, packed(last)], [*keys, "counts"])

    types = ", ".join(f"{key} {rows.schema[key].dataType.simpleString()}" for key in keys)
    return rows.sortWithinPartitions(*keys).mapInArrow(add, f"{types}, counts binary")


def score_limits(c12: np.ndarray, c1: np.ndarray, c2: np.ndarray, n: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The ends of the interval of each row's scores; resamplings without a score do not count."""
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (np.log(c12) - np.log(c2) + (np.log(n) - np.log(c1))) / -np.log(c12 / n)
    scores[(c12 == 0) | (c12 == n)] = np.nan
    size = np.count_nonzero(~np.isnan(scores), axis=1)
    # What is no number is sorted last.
    scores.sort(axis=1)
    outside, rows = np.floor(TAIL * size).astype(int), np.arange(len(scores))
    return tuple(pa.array(scores[rows, at], pa.float64(), mask=size == 0)
                 for at in (outside, np.maximum(size - 1 - outside, 0)))


def score_intervals(run: CollocationRun, selected: DataFrame, resamplings: int = RESAMPLINGS,
                    seed: int = 42) -> DataFrame:
    """``group, w1, w2, npmi, low, high`` of each selected pair; ``run.kept`` needs ``rec_key``.

    Resamplings without the pair have no score and do not count.
    """
    group = run.group
    kept = materialize(run.kept.where("match_count > 0").select(
        group, "w1", "w2", F.coalesce("rec_key", F.lit(0)).alias("rec_key"), "match_count"),
        f"{run.work_dir}/resampled-records")
    found = materialize(selected.select(group, "w1", "w2", "npmi"), f"{run.work_dir}/selected")

    def resampled(part: pa.RecordBatch) -> np.ndarray:
        return (repeats(part.column("rec_key").to_numpy(), resamplings, seed)
                * part.column("match_count").to_numpy().astype(float)[:, None])

    def total(keys: list[str], name: str) -> DataFrame:
        rows = kept
        if len(keys) > 1:
            # A merge join brings equal keys together, and may split a hot word.
            rows = kept.join(found.select(*keys).distinct().hint("merge"), keys, "left_semi")
        parts = sum_sorted(rows.select(*keys, "rec_key", "match_count"), keys, resampled)
        whole = sum_sorted(parts.repartition(*keys), keys, lambda part: unpacked(part.column("counts"), resamplings))
        return materialize(whole.withColumnRenamed("counts", name), f"{run.work_dir}/resampled-{name}")

    counts = found
    for name, keys in (("c12", [group, "w1", "w2"]), ("c1", [group, "w1"]), ("c2", [group, "w2"])):
        counts = counts.join(total(keys, name), keys)
    counts = join_small(counts, total([group], "n"), group)
    names = [group, "w1", "w2", "npmi"]

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ends = score_limits(*(unpacked(part.column(name), resamplings) for name in ("c12", "c1", "c2", "n")))
                yield pa.record_batch([*part.select(names).columns, *ends], [*names, "low", "high"])

    return counts.select(*names, "c12", "c1", "c2", "n").mapInArrow(
        limits, f"{group} {found.schema[group].dataType.simpleString()}, w1 string, w2 string, "
                "npmi double, low double, high double")


def collocation_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """An interval around the score of every collocation of the corpus."""
    run = corpus_run(spark, data_dir)
    return score_intervals(run, run.collocations())
