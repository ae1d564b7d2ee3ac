"""Deterministic sampling that keeps all rows of a key together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**32


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each non-null key with probability ``fraction`` and return all of its rows.

    Selection is based on a hash of the seed and key. It needs no shuffle, is independent of partitioning, and
    selects the same keys from any table, so samples of lines and orders can still be joined.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1.")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), key), F.lit(_HASH_BUCKETS)
    )
    return df.filter(
        F.col(key).isNotNull() & (hash_bucket < round(fraction * _HASH_BUCKETS))
    )
