"""Bounded-size predicates that prune most rows at scan time, before an exact join.

They never produce false negatives, regardless of the number of keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from starloom.functions.keys import any_of
from starloom.session import materialize_with_metrics

# At this size (32 MB), the false positive rate is 1% for 20 million keys and one third for 100 million.
MAX_BLOOM_WORDS = 2**22
_KEYS_PER_WORD = 3
MAX_RANGES = 64


def build_bloom_filter(*key_tables: DataFrame) -> Column:
    """Build a predicate that matches every row whose key is in any of the tables, plus some false positives.

    This is a blocked Bloom filter in which each key sets three bits of one 64-bit word.
    """
    hashes = [
        xxhash64(lit(index), *keys.columns) for index, keys in enumerate(key_tables)
    ]
    hashes_df = reduce(
        DataFrame.union,
        (
            keys.select(key_hash.alias("hash"))
            for keys, key_hash in zip(key_tables, hashes)
        ),
    )
    hashes_df, metrics = materialize_with_metrics(hashes_df, keys=count("*"))
    num_words = min(metrics["keys"] // _KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)

    def word_index(key_hash: Column) -> Column:
        return shiftrightunsigned(key_hash, 18) % num_words

    def bit_mask(key_hash: Column) -> Column:
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    zero_words = hashes_df.sparkSession.range(0, num_words, 1, 1).select(
        "id", lit(0).alias("bits")
    )
    words = zero_words.union(
        hashes_df.select(word_index(col("hash")), bit_mask(col("hash")))
    )
    words = words.groupBy("id").agg(bit_or("bits").alias("bits"))
    bloom = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"]).scalar()
    return any_of(
        bitwise_not(bloom[word_index(key_hash).cast("int")]).bitwiseAND(
            bit_mask(key_hash)
        )
        == 0
        for key_hash in hashes
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of up to ``MAX_RANGES`` intervals that cover all values of an id column in ``df``.

    In a table clustered by that column, Parquet skips the pages outside these intervals.
    """
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return lit(False)
    bucket = floor(
        (col(column).cast("double") - float(min_id))
        / ((max_id - min_id) / MAX_RANGES + 1)
    )
    ranges = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return expr(
        " OR ".join(
            f"{column} >= {lower} AND {column} <= {upper}" for _, lower, upper in ranges
        )
    )
