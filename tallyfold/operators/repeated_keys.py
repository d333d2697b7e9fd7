"""Separation of rows with unique keys from potential duplicates, without shuffling the rows.

Only 64-bit hashes of the keys are shuffled. Duplicate hashes go into a broadcast Bloom filter of bounded size.
It has no false negatives, but the fuller it gets, the more unique rows are treated as potential duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import quoted
from tallyfold.operators.joins import is_broadcast_enabled
from tallyfold.operators.task_code import pack_hashes, repeated_hashes
from tallyfold.session import materialize_as_table

# The Bloom filter has one row per non-zero 64-bit word. Each hash sets three bits of one word.
FILTER_WORDS = 2**21
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 38, 44)
)


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and potential duplicates. Rows sharing a key stay together.

    `df` is re-evaluated for each output, so it must be deterministic. If broadcast joins are disabled,
    all rows are returned as potential duplicates.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return df.limit(0), df
    hashed = df.withColumn("_hash", F.xxhash64(*map(quoted, keys)))
    word_index = F.pmod("_hash", F.lit(FILTER_WORDS))
    bitmask = F.expr(_BITS)
    bloom_filter = materialize_as_table(
        hashed.select("_hash")
        .mapInArrow(pack_hashes, "bucket int, hashes binary")
        .groupBy("bucket")
        .applyInArrow(repeated_hashes, "_hash bigint")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = hashed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    in_filter = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    unique, candidates = (
        probed.filter(cond).drop("_hash", "_word", "_bits")
        for cond in (~in_filter, in_filter)
    )
    return unique, candidates
