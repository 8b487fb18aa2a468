"""A Bloom filter column expression that drops most non-matching texts before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rollcall.llm.tables import stage

_KEYS_PER_WORD = 4
# Caps the filter at 16 MB, since every task receives it. Still rejects most rows at 50M keys.
_MAX_WORDS = 1 << 21


def might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Return a non-null predicate that is true for all rows whose ``key_col`` is in ``keys_df``.

    False positives are possible. The filter size is capped, so very large key sets only increase
    the false positive rate.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(xxhash64(key_col), num_words)
    first_bit, second_bit = (
        expr(f"shiftleft(1L, hash({seed}, {key_col}) & 63)") for seed in (1, 2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    zero_words = keys_df.sparkSession.range(num_words).withColumn("bits", lit(0))
    words = (
        zero_words.union(keys_df.select(word_index, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = stage(
        words.agg(sort_array(collect_list(struct("*")))["bits"].alias("words"))
    )
    return get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask
