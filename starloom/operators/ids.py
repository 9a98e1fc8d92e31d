"""Surrogate key generation without a global sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from starloom.session import get_shuffle_partitions

LANES_PER_PARTITION = 16


def with_new_ids(df: DataFrame, id_column: str, last_id: int) -> DataFrame:
    """Assign unique ids greater than ``last_id`` to distinct rows.

    Rows are hashed into buckets with interleaved ids, so each bucket is numbered independently and
    few ids are skipped. Assignment is deterministic: a retried task produces the same ids.
    """
    num_buckets = LANES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    row_hash = xxhash64(*df.columns)
    # Hashes do not compress, so recompute the hash after the shuffle to reduce shuffle size.
    hashed = (
        df.withColumn("_lane", pmod(row_hash, lit(num_buckets)))
        .repartition("_lane")
        .withColumn("_hash", row_hash)
    )
    row_index = (
        row_number()
        .over(Window.partitionBy("_lane").orderBy("_hash", *df.columns))
        .cast("bigint")
        - 1
    )
    return hashed.select(
        (row_index * num_buckets + col("_lane") + (last_id + 1)).alias(id_column),
        *df.columns
    )
