"""Join wide rows to a lookup of keys without shuffling the rows that cannot match.

A lookup too large to broadcast is reduced to a blocked Bloom filter (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007), which is broadcast instead. The filter is a regular DataFrame with
one row per block: each key hashes to one block and sets one bit in each of that block's words.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup_join
from orderloom.session import BROADCAST_ROWS
from orderloom.workspace import checkpoint_reliably

_WORDS_PER_BLOCK = 8
_POSITION_BITS = 6

# The false positive rate is about 1% at the target number of keys per block, and about 50% at the maximum.
_KEYS_PER_BLOCK = 48
_MAX_KEYS_PER_BLOCK = 160


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, wide DataFrame to a materialized lookup of a few numeric columns ('inner', 'semi' or 'anti').

    The result is exact. The lookup's row count only determines what is shuffled: nothing if it can be broadcast,
    only candidate matches if its Bloom filter fits within the same broadcast limit, and otherwise all rows.
    """
    if how not in ("inner", "semi", "anti"):
        raise ValueError(f"A sifted join cannot be a {how!r} join.")
    lookup_count = lookup.count()
    broadcast_limit = BROADCAST_ROWS.of(lookup.sparkSession)
    if lookup_count <= broadcast_limit:
        return df.join(F.broadcast(lookup), list(keys), how)
    if lookup_count > broadcast_limit * _MAX_KEYS_PER_BLOCK:
        return lookup_join(df, lookup, keys, how)
    candidates, unmatched = split_by_bloom_filter(
        df,
        lookup,
        keys,
        min(math.ceil(lookup_count / _KEYS_PER_BLOCK), broadcast_limit),
    )
    joined = lookup_join(candidates, lookup, keys, how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the lookup and rows whose key is definitely not.

    At most ``blocks`` rows are broadcast. The join keys must have the same types on both sides.
    """
    block_index = F.pmod(F.xxhash64(*keys), F.lit(blocks))
    bit_hash = F.xxhash64(*keys, F.lit(1))
    bit_positions = {
        f"_word_{word}": F.shiftright(bit_hash, word * _POSITION_BITS)
        .bitwiseAND(2**_POSITION_BITS - 1)
        .cast("int")
        for word in range(_WORDS_PER_BLOCK)
    }
    one = F.lit(1).cast("long")
    words = (
        F.bit_or(F.call_function("shiftleft", one, position)).alias(name)
        for name, position in bit_positions.items()
    )
    bloom_filter = checkpoint_reliably(
        lookup.groupBy(block_index.alias("_block")).agg(*words)
    )

    probed = df.join(F.broadcast(bloom_filter), block_index == F.col("_block"), "left")
    might_contain = reduce(
        and_,
        (
            F.bit_get(name, position).eqNullSafe(1)
            for name, position in bit_positions.items()
        ),
    )
    return probed.filter(might_contain).drop(*bloom_filter.columns), probed.filter(
        ~might_contain
    ).drop(*bloom_filter.columns)
