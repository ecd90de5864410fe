"""A Bloom filter that lets most rows skip a shuffle join when the keys are too many to broadcast."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pinwatch.functions.columns import null_as_false, alias_columns
from pinwatch.workspace import checkpoint

# Caps the filter at about 50 MB. Beyond 25 million keys, the false positive rate increases.
MAX_BLOCKS = 1 << 18
# Keeps the false positive rate below 2%.
_KEYS_PER_BLOCK = 96
_WORDS_PER_BLOCK = 16
_KEY_BITS = 4


def split_by_keys(
    rows: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    All columns of `keys` form the join key. Each output scans `rows`, and neither shuffles it.
    """
    num_blocks = min(num_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    # Cast to the key schema, since equal numbers of different types hash differently.
    digest = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in keys.schema)
    )

    def with_position(df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", digest).select(
            "*", *_bloom_filter_position(col("key_hash"), num_blocks)
        )

    word_index = col("key_word")
    mask = col("key_mask")
    words = [
        bit_or(when(word_index == i, mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = checkpoint(
        with_position(keys).groupBy("key_block").agg(array(*words).alias("key_words"))
    )
    probed = with_position(rows).join(broadcast(bloom_filter), "key_block", "left")
    may_match = null_as_false(get("key_words", word_index).bitwiseAND(mask) == mask)
    return probed.where(may_match).select(*rows.columns), probed.where(
        ~may_match
    ).select(*rows.columns)


def _bloom_filter_position(digest: Column, num_blocks: int) -> list[Column]:
    """Return a key's block index, word index within the block, and bitmask within the word."""

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return pmod(shiftright(digest, shift), lit(num_buckets)).cast("int")

    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, hash_bucket(6 * i, 64))
        for i in range(_KEY_BITS)
    ]
    return alias_columns(
        key_block=hash_bucket(32, num_blocks),
        key_word=hash_bucket(6 * _KEY_BITS, _WORDS_PER_BLOCK),
        key_mask=reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    )
