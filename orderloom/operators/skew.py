"""Skewed key detection and salted joins that distribute those keys across tasks.

Adaptive query execution (AQE) alone is not enough here. It does not split a skewed join when one side comes
directly from an aggregation, and it measures compressed bytes, so a million duplicate rows look small.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frequent import approx_frequent_values
from orderloom.session import BROADCAST_ROWS, SKEWED_KEY_ROWS, get_shuffle_partitions

# Maps the hash of each skewed key to its number of salt buckets.
SkewedKeys = Mapping[int, int]

SALT_COLUMN = "_salt"

# Shuffles with fewer partitions use the detection threshold for this count, at no extra cost.
_MIN_PARTITIONS = 250

# The smallest fraction of a table that Spark's largest sketch can resolve.
_MIN_SHARE = 1e-5


def find_skewed_keys(keys: Sequence[str], *tables: DataFrame) -> list[SkewedKeys]:
    """Find each table's keys that would fill half a shuffle partition: at most four per partition, or 800.

    Runs one job that reads only the key columns. The result affects partitioning but never the
    output rows, so hash collisions and estimation errors cannot affect correctness.
    """
    spark = tables[0].sparkSession
    threshold = get_skew_threshold(spark)
    hashes = (
        table.select(F.lit(position).alias("position"), F.xxhash64(*keys).alias("key"))
        for position, table in enumerate(tables)
    )
    # Sample fewer rows for higher-resolution sketches to keep each task's output small.
    sample_fraction = min(_MIN_PARTITIONS / get_shuffle_partitions(spark), 1.0)
    hashes = reduce(DataFrame.union, hashes).sample(sample_fraction, seed=0)
    frequent_keys = approx_frequent_values(
        hashes, "key", threshold, error=0.375 * threshold, by=["position"]
    )
    skewed = frequent_keys.filter(
        F.col("occurrences") >= sample_fraction * SKEWED_KEY_ROWS.of(spark)
    ).collect()
    shares = (
        {row.key: row.share for row in skewed if row.position == position}
        for position in range(len(tables))
    )
    return [allocate_salt_buckets(spark, table_shares) for table_shares in shares]


def get_skew_threshold(spark: SparkSession) -> float:
    """Return the fraction of a table at which a key counts as skewed, if it also has enough rows to be worth salting."""
    return max(0.5 / max(get_shuffle_partitions(spark), _MIN_PARTITIONS), _MIN_SHARE)


def allocate_salt_buckets(
    spark: SparkSession, shares: Mapping[int, float]
) -> SkewedKeys:
    """Map each skewed key hash to a salt bucket count, based on its share of the rows.

    The count is a power of four that puts each bucket well below the skew threshold, capped at the partition count.
    """
    num_partitions = get_shuffle_partitions(spark)
    threshold = get_skew_threshold(spark)
    return {
        key: min(num_partitions, 4 ** math.ceil(1 + math.log(share / threshold, 4)))
        for key, share in shares.items()
    }


def is_skewed_key(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hashes``, as returned by :func:`find_skewed_keys`."""
    # Build a SQL expression, since ``isin`` would call into the JVM once per value.
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in sorted(hashes))
    return (
        F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")
        if hashes_sql
        else F.lit(False)
    )


def merge_skewed_keys(*mappings: SkewedKeys) -> SkewedKeys:
    """Merge the skewed keys of several tables, keeping the largest bucket count for each key."""
    return {
        key: max(skewed.get(key, 0) for skewed in mappings)
        for skewed in mappings
        for key in skewed
    }


def compute_salt(rows: DataFrame, keys: Sequence[str], heavy: SkewedKeys) -> Column:
    """Return a salt that distributes the rows of each skewed key in ``heavy`` across its buckets, or 0 for other rows.

    The salt is derived from the row's values and its input partition. This separates even exact duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    if not heavy:
        return F.lit(0)
    hashable_columns = [
        rows[name] for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *hashable_columns),
        _salt_bucket_count(keys, heavy),
    )
    return F.when(is_skewed_key(keys, heavy), salt).otherwise(0)


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_skew: SkewedKeys,
    right_skew: SkewedKeys,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both inputs. As an extra join key, it distributes skewed keys without changing the matches."""
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            "Join keys must have the same types on both sides, or equal keys hash differently."
        )
    # A key skewed on both sides causes a many-to-many fan-out, so it gets one bucket per shuffle partition.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left_buckets = {
        key: num_partitions if key in right_skew else count
        for key, count in left_skew.items()
    }
    right_buckets = {
        key: count for key, count in right_skew.items() if key not in left_skew
    }
    return _add_salt(left, keys, left_buckets, copied=right_buckets), _add_salt(
        right, keys, right_buckets, copied=left_buckets
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    heavy: Sequence[SkewedKeys] | None = None,
) -> DataFrame:
    """Inner join two tables, salting skewed keys on either side. Pass ``heavy`` if both sides' skewed keys are known."""
    left = _drop_null_keys(left, keys)
    right = _drop_null_keys(right, keys)
    left_skew, right_skew = heavy or find_skewed_keys(keys, left, right)
    return _salted_join(left, right, keys, "inner", left_skew, right_skew)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Join rows that may have skewed keys, including null, to a lookup table with one or a few rows per key.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. Pass ``heavy`` if the skewed keys are already known.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    if heavy is None:
        (heavy,) = find_skewed_keys(keys, rows)
    return _salted_join(rows, _drop_null_keys(lookup, keys), keys, how, heavy, {})


def counted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table of a few numeric columns, choosing the strategy by its row count.

    A small lookup is broadcast, so ``rows`` needs no skew detection or shuffle. Larger ones use :func:`lookup_join`.
    """
    if lookup.count() <= BROADCAST_ROWS.of(lookup.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return reduce(lambda df, key: df.filter(F.col(key).isNotNull()), keys, rows)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_skew: SkewedKeys,
    right_skew: SkewedKeys,
) -> DataFrame:
    salted_left, salted_right = salt_join_inputs(
        left, right, keys, left_skew, right_skew
    )
    if left_skew or right_skew:
        return salted_left.join(salted_right, [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )
    return left.join(right, list(keys), how)


def _add_salt(
    rows: DataFrame, keys: Sequence[str], skewed: SkewedKeys, copied: SkewedKeys
) -> DataFrame:
    """Assign one salt per row for ``skewed`` keys, replicate rows of ``copied`` keys for every salt, and use 0 otherwise."""
    salt = compute_salt(rows, keys, skewed)
    if not copied:
        return rows.withColumn(SALT_COLUMN, salt)
    all_salts = F.sequence(F.lit(0), _salt_bucket_count(keys, copied) - 1)
    return rows.withColumn(
        SALT_COLUMN,
        F.explode(
            F.when(is_skewed_key(keys, copied), all_salts).otherwise(F.array(salt))
        ),
    )


def _salt_bucket_count(keys: Sequence[str], heavy: SkewedKeys) -> Column:
    """Return the number of salt buckets for the row's skewed key. Only a few distinct counts occur."""
    hashes_by_count = {
        count: [key for key in heavy if heavy[key] == count]
        for count in set(heavy.values())
    }
    return F.coalesce(
        *(
            F.when(is_skewed_key(keys, hashes), count)
            for count, hashes in hashes_by_count.items()
        )
    )
