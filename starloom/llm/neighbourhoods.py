"""Group hash buckets into bounded comparison tasks without materialising candidate pairs.

A bucket's *anchor* is its smallest id, and all buckets with the same anchor form a *neighbourhood*. Rows
that share a bucket share a neighbourhood, but a row that shares dozens of buckets with its
near-duplicates belongs to only a few neighbourhoods, so its text or vector is shuffled only a few times.

A neighbourhood too large for one task is hash-partitioned into *blocks*. A *tile* is a pair of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.operators.joins import salted_lookup_join
from starloom.session import measured, get_shuffle_partitions

TILE_KEY = ("anchor", "first_block", "second_block")


def assign_anchors(entries: DataFrame) -> DataFrame:
    """Add an ``anchor`` to each (``bucket``, ``id``) entry, dropping single-entry buckets."""
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("anchor"), count("*").alias("entries")
    )
    shared_buckets = measured(buckets.where("entries > 1"))
    return salted_lookup_join(
        entries, shared_buckets, ["bucket"], size="entries", spread_by="id"
    ).drop("entries")


def with_neighbourhood_totals(members: DataFrame, **aggregations: Column) -> DataFrame:
    """Compute the named aggregations per neighbourhood and join them to each (``anchor``, ``id``) member."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    totals = members.groupBy("anchor").agg(count("*").alias("members"), *agg_exprs)
    return salted_lookup_join(
        members, totals, ["anchor"], size="members", spread_by="id"
    ).drop("members")


def hash_to_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("anchor", "id"), num_blocks)


def tiled(members: DataFrame, open_blocks: Column) -> DataFrame:
    """Replicate each member to its block's tiles, given its ``block`` index and the block count ``blocks``.

    Blocks with an index of ``open_blocks`` or higher are paired only with blocks below ``open_blocks``.
    """
    num_partners = when(col("block") < open_blocks, col("blocks")).otherwise(
        open_blocks
    )
    replicated_df = members.where(num_partners > 0).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return replicated_df.withColumns(
        {
            "first_block": least("block", "partner"),
            "second_block": greatest("block", "partner"),
        }
    )


def repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys`` across all shuffle partitions, since comparisons are expensive relative to the data size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
