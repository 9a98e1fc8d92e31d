"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of colocated rows are processed in descending size order, and a min-heap assigns each to the
least-loaded shard. A single heap does not scale to all groups in a corpus, so the largest groups, which
dominate the balance, are scheduled together and the rest are hashed into buckets called lanes. Each lane
is balanced independently, with its own heap initialised to the lane's share of the large groups' loads.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from starloom.operators.joins import salted_lookup_join
from starloom.operators.ranking import add_row_number_and_lag
from starloom.session import measured, scratch, materialize_with_metrics

# Ensures that no group scheduled in a lane exceeds 1 / LARGE_GROUPS_PER_SHARD of a shard.
LARGE_GROUPS_PER_SHARD = 32
_LARGEST_FIRST = [("size", "descending"), ("group", "ascending")]


def schedule_longest_first(
    sizes: Sequence[int], loads: Sequence[float], first_choice: int = 0
) -> list[int]:
    """Return a shard for each size, given in descending order. Ties break in cyclic order from ``first_choice``."""
    heap = [
        (load, (shard - first_choice) % len(loads), shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    shard_ids = []
    for size in sizes:
        load, rank, shard = heap[0]
        heapq.heapreplace(heap, (load + size, rank, shard))
        shard_ids.append(shard)
    return shard_ids


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    group: Column,
    size: Column,
    lane_groups: int = 100_000,
) -> DataFrame:
    """Return each row as a ``row`` struct with its ``size``, ``shard`` and contiguous zero-based ``slot`` in the shard.

    Rows with the same ``group`` get adjacent slots in one shard, and total ``size`` per shard is as balanced
    as the groups allow. Each task schedules about ``max(lane_groups, 100 * num_shards)`` groups.

    A null group is treated as a regular key, and a null size as 0. Duplicate rows each get a slot. Equal-sized
    groups and the rows within a group are ordered by hash, so the result is independent of input order.
    Columns of any name, type and length are preserved, and empty input gives an empty result.
    """
    digest = coalesce(unhex(md5(group.cast("string"))), lit(b""))
    keyed = rows.select(
        struct("*").alias("row"),
        digest.alias("group"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
    )
    with scratch(rows.sparkSession):
        # Sort by a row hash instead of the row: maps are not orderable, and range bounds would hold whole texts.
        # The serial number only distinguishes duplicate rows, so that they can also be spread across tasks.
        sort_keys = {
            "draw": xxhash64(col("row").cast("string")),
            "serial": monotonically_increasing_id(),
        }
        keyed = measured(keyed.withColumns(sort_keys))
        groups = keyed.groupBy("group").agg(
            F.sum("size").alias("size"), count("*").alias("members")
        )
        schedule = measured(
            _schedule_groups(groups, num_shards, max(lane_groups, 100 * num_shards))
        )
        assigned = salted_lookup_join(
            keyed, schedule, ["group"], size="members", spread_by="serial"
        )
        numbered = add_row_number_and_lag(assigned, ["shard"], ["group", *sort_keys])
    return numbered.select("row", "size", "shard", (col("position") - 1).alias("slot"))


def _schedule_groups(groups: DataFrame, num_shards: int, lane_groups: int) -> DataFrame:
    """Return the assigned ``shard`` and row count (``members``) for each ``group``."""
    groups, metrics = materialize_with_metrics(groups, count=count("*"))
    large_groups = (
        groups.orderBy(desc("size"), "group")
        .limit(LARGE_GROUPS_PER_SHARD * num_shards)
        .toArrow()
    )
    large_groups = large_groups.sort_by(_LARGEST_FIRST)
    shard_ids = np.array(
        schedule_longest_first(large_groups["size"].to_pylist(), [0] * num_shards),
        np.int32,
    )
    scheduled = groups.sparkSession.createDataFrame(
        large_groups.drop_columns("size").append_column("shard", [shard_ids])
    )

    num_lanes = max(1, math.ceil(metrics["count"] / lane_groups))
    loads = (
        np.bincount(shard_ids, large_groups["size"].to_numpy(), num_shards) / num_lanes
    ).tolist()

    def schedule_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by(_LARGEST_FIRST)
        lane_shard_ids = schedule_longest_first(
            lane["size"].to_numpy().tolist(),
            loads,
            first_choice=lane["lane"][0].as_py(),
        )
        return lane.select(["group", "members"]).append_column(
            "shard", pa.array(lane_shard_ids, pa.int32())
        )

    small_groups = groups.join(broadcast(scheduled), "group", "left_anti")
    by_lane = small_groups.withColumn(
        "lane", pmod(xxhash64("group"), lit(num_lanes))
    ).groupBy("lane")
    return by_lane.applyInArrow(
        schedule_lane, "group binary, members long, shard int"
    ).unionByName(scheduled)


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with one sorted slot range per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
