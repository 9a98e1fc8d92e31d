"""Compaction and deduplication jobs that clean up the star schema after repeated loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from starloom.functions.calendar import timestamp_literal
from starloom.functions.keys import any_of, all_not_null
from starloom.operators.joins import lookup_join
from starloom.plans.members import DIMENSIONS, Dimension, get_min_id_per_key
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    F_ORDER,
    FACT_KEY,
    DIMENSION_ID_COLUMNS,
    Table,
    get_table_by_name,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

MOVED_ORDERS = Table(
    "stage_moved_orders",
    {
        "order_id": "bigint",
        **DIMENSION_ID_COLUMNS,
        **{f"old_{name}": "bigint" for name in DIMENSION_ID_COLUMNS},
    },
)


def rewrite_table(
    spark: SparkSession, input_dir: str, output_dir: str, *, table: str
) -> DataFrame:
    """Rewrite a table with the same rows, compacting small writes and removing its dependency on the input files.

    The fact table and the datamart are then partitioned by month, so loads read only the affected partitions.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    table_definition = get_table_by_name(table, warehouse.tables())
    return warehouse.store(table_definition, warehouse.read(table_definition))


def compact_repeated_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate unfinished orders in the fact table.

    Each group of duplicates keeps its lowest id, and its latest load timestamp so that the next refresh
    does not miss pending changes. Returns the deduplicated fact table with each group's size in ``copies``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    grouped_orders = warehouse.read(F_ORDER).groupBy(*FACT_KEY)
    deduplicated = grouped_orders.agg(
        F.min("order_id").alias("order_id"),
        F.max("load_dttm").alias("load_dttm"),
        count("*").alias("copies"),
    )
    target_table = F_ORDER.plus(copies="bigint")
    with warehouse.transaction("compact_repeated_orders") as tx:
        # Record the id high-water mark first, so that the ids of removed duplicates are never reused.
        tx.find_last_ids(F_ORDER)
        tx.replace(target_table, deduplicated)
    return warehouse.read(target_table)


def _duplicates_table(dimension: Dimension) -> Table:
    return Table(
        f"stage_duplicate_{dimension.name}",
        {dimension.id_column: "bigint", "lowest_id": "bigint"},
    )


def _find_duplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows that share a natural key with a lower-id row, along with the lowest id for that key."""
    duplicate_keys = get_min_id_per_key(members, dimension).where("warehouse_rows > 1")
    candidates = lookup_join(
        members.where(all_not_null(dimension.key)), duplicate_keys, dimension.key
    )
    return candidates.where(col(dimension.id_column) != col("lowest_id"))


def _remap_fact_keys(snapshot: Snapshot) -> DataFrame:
    """Remap the fact table's foreign keys to the surviving ids, adding the originals as ``old_`` columns and a ``moved`` flag."""
    orders = snapshot.read(F_ORDER)
    for dimension in DIMENSIONS:
        name = dimension.id_column
        orders = orders.join(snapshot.read(_duplicates_table(dimension)), name, "left")
        orders = orders.withColumns(
            {f"old_{name}": col(name), name: coalesce("lowest_id", name)}
        ).drop("lowest_id")
    return orders.withColumn(
        "moved",
        any_of(col(name) != col(f"old_{name}") for name in DIMENSION_ID_COLUMNS),
    )


def _deduplicate_dimensions(tx: Transaction) -> None:
    tx.find_last_ids(*(dimension.table for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        tx.replace(
            _duplicates_table(dimension),
            _find_duplicate_members(tx.read(dimension.table), dimension),
        )
    orders = _remap_fact_keys(tx)
    load_time = when(col("moved"), timestamp_literal(tx.run_time)).otherwise(
        col("load_dttm")
    )
    tx.replace(MOVED_ORDERS, orders.where("moved"))
    tx.replace(F_ORDER, orders.withColumn("load_dttm", load_time))
    for dimension in DIMENSIONS:
        duplicates = tx.read(_duplicates_table(dimension))
        tx.replace(
            dimension.table,
            tx.read(dimension.table).join(duplicates, dimension.id_column, "left_anti"),
        )


def consolidate_duplicate_members(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Deduplicate the dimensions by natural key, keeping the lowest id and remapping orders to it.

    The four tables are committed atomically. Remapped orders get the run time as their load timestamp, so
    that the next refresh picks them up. Datamart rows of removed customers remain until a rebuild or
    backfill. Returns the remapped orders with their old and new foreign keys.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("consolidate_duplicate_members", _deduplicate_dimensions)
    return warehouse.read(MOVED_ORDERS)
