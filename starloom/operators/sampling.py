"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_BUCKETS = 1_000_000


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all of their rows.

    Selection depends only on the key value and the seed, so a key's rows are sampled together without a shuffle,
    and samples are consistent across tables and days.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.filter(
        pmod(xxhash64(lit(seed), key), lit(HASH_BUCKETS)) < fraction * HASH_BUCKETS
    )
