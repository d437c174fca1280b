"""Bloom filter pruning of historical data by the keys of a batch, before any history is shuffled.

A plain join avoids that shuffle only if the batch is small enough to broadcast, whereas a Bloom filter has a fixed
maximum size for any batch. This is a blocked Bloom filter that stores all bits of a key in one 64-bit word (Putze,
Sanders and Singler, 2007), so it is an ordinary DataFrame of words: built with an aggregation and probed with a hash
join in generated code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1% for up to ten million keys. More keys only raise that rate.
FILTER_WORDS = 2**21

_BITS_PER_KEY = 4


def bloom_prefilter(
    history: DataFrame,
    batch: DataFrame,
    on: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return all `history` rows whose key is in `batch`, plus some false positives. Key matching is null-safe.

    The key columns must have the same types on both sides. At most `num_words` (index, bits) pairs are broadcast.
    """
    word_index, bit_mask = _place(on, num_words)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return history.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def bloom_semi_join(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the `history` rows whose key is in `batch`, using a Bloom prefilter and then a semi join."""
    return bloom_prefilter(history, batch, on).join(batch, list(on), "left_semi")


def _place(on: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high 32 bits of its hash) and bit mask (six low hash bits per position)."""
    key_hash = f"xxhash64({', '.join(on)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(f"pmod(shiftright({key_hash}, 32), {num_words})"), F.expr(
        " | ".join(bit_exprs)
    )
