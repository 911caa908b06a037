"""Skew-aware lookup joins and key prefilters that reduce shuffle volume."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillcast.operators.sizing import HotKeys, find_hot_keys, fits_broadcast


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per join key. Null keys never match.

    The lookup is broadcast if it passes the size check; otherwise a sort-merge join is used. If the keys may be
    skewed, set ``spread_by`` to a column that varies within a key. Rows with hot keys are then salted by that column,
    and only the matching ``lookup`` rows are replicated. Adaptive query execution alone is not enough, because it
    cannot split a skewed join whose other side is an aggregate on the same keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup, saves_shuffling=df):
        return df.join(broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(df, keys) if spread_by else None
    if not hot_keys:
        return df.join(lookup.hint("merge"), keys, how)
    # Join keys need the same types on both sides to produce the same hash.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    salted = _with_slice_counts(df, hot_keys).withColumn(
        "_salt", pmod(xxhash64(spread_by), "_slices")
    )
    replicated = _with_slice_counts(lookup, hot_keys).withColumn(
        "_salt", expr("explode(sequence(0L, _slices - 1))")
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the ``batch`` keys without a shuffle if they can be broadcast; otherwise return it as is."""
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys, saves_shuffling=df):
        return df.join(broadcast(batch_keys), list(keys), "left_semi")
    return df


class KeyFilter:
    """Bloom filter over the integer ``keys`` of ``keys_df``, including nulls, for splitting a table without a shuffle.

    All bits for a key fall in one 64-bit word, and at most ``MAX_WORDS`` words are broadcast regardless of key count.
    The false positive rate is about 0.5% and rises beyond 16 million keys, so an exact match must follow.
    """

    MAX_WORDS = 1 << 22
    _KEYS_PER_WORD = 4
    _BITS_PER_KEY = 4

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._count = keys_df.count()
        key_hash = xxhash64(*[col(key).cast("long") for key in keys])
        num_words = min(self.MAX_WORDS, self._count // self._KEYS_PER_WORD + 1)
        bit_offsets = [
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(self._BITS_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in bit_offsets
        ]
        word_index = pmod(shiftright(key_hash, 6 * self._BITS_PER_KEY), lit(num_words))
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        self._words = broadcast(
            keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )
        self._is_set: Column = (self._words["word"] == word_index) & (
            self._words["bits"].bitwiseAND(mask) == mask
        )

    def __bool__(self) -> bool:
        return self._count > 0

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._is_set, "left_anti")


def _with_slice_counts(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``_slices``, the salt bucket count (1 for non-hot keys). The hot key list is capped, so safe to broadcast."""
    hot_key_table = pa.table(
        {"_hash": list(hot_keys.slices), "_slices": list(hot_keys.slices.values())}
    )
    slice_counts = broadcast(df.sparkSession.createDataFrame(hot_key_table))
    return (
        df.withColumn("_hash", hot_keys.key_hash)
        .join(slice_counts, "_hash", "left")
        .drop("_hash")
        .fillna({"_slices": 1})
    )
