"""Repeatable Bernoulli sampling of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def uniform_from_key(key: Column, seed: int) -> Column:
    """A value in [0, 1) from a hash of the record key and the seed.

    It depends only on the key and the seed, never on the partitioning,
    so the same seed and input give the same sample on any cluster.
    """
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / F.lit(_UNIT)


def sample_records(df: DataFrame, fraction: float = 0.05, seed: int = 42,
                   key: str = "rec_key") -> DataFrame:
    """Keep each row independently with probability ``fraction``; unweighted, not rescaled."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_from_key(F.col(key), seed) < F.lit(fraction))
