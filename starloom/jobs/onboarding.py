"""Load an external source into all tables of the star schema."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from starloom.functions.keys import all_not_null
from starloom.jobs import loading
from starloom.operators.merge import ACTION_COLUMN, INSERTED, UPDATED, get_changed_rows
from starloom.plans.labels import join_dimension_attributes
from starloom.plans.members import DIMENSIONS
from starloom.plans.staging import Source, find_incomplete_key_orders
from starloom.plans.star import Star
from starloom.sources.tables import F_ORDER, ORDER_LIFECYCLE_COLUMNS, STAR_TABLES
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse


def _stage_source(tx: Transaction) -> Source:
    """Start the source scans that do not depend on the warehouse. Each drops exact duplicates."""
    source = Source.of(tx)
    for dimension in DIMENSIONS:
        loading.stage_members(tx, dimension, source.rows_of(dimension))
    tx.find_last_ids(*STAR_TABLES)
    loading.quarantine_orders(tx, find_incomplete_key_orders(source))
    return source


def load_source(tx: Transaction) -> None:
    """Merge the dimensions, then merge the fact table using the updated dimensions."""
    source = _stage_source(tx)
    loading.merge_staged_members(tx, DIMENSIONS)
    loading.stage_orders_from_staged_members(tx, source)
    loading.merge_staged_orders(tx, null_safe=False)


def load_changes(tx: Transaction) -> None:
    """Write only new or changed dimension members and orders."""
    source = _stage_source(tx)
    for dimension in DIMENSIONS:
        valid_members = tx.read(loading.staged_members(dimension)).where(
            all_not_null(dimension.key)
        )
        tx.upsert(
            dimension.table,
            get_changed_rows(
                loading.upsert_members(tx, dimension, valid_members, only_changes=True)
            ),
        )
    loading.quarantine_members(tx, DIMENSIONS)
    loading.stage_orders_from_staged_members(tx, source)
    loading.append_new_orders(tx)


def onboard_source(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Atomically load the source into the three dimensions and the fact table.

    Every matched row gets a new load time. Matching uses standard SQL equality, so an order with a null
    date or status never matches and is reinserted on every load. ``onboard_changes`` avoids both effects.
    Returns the full fact table joined with its dimension attributes.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("onboard_source", load_source)
    star = Star.of(warehouse, loading.read_with_actions(warehouse, F_ORDER))
    attributes = [
        "customer_name",
        "customer_email",
        "craftsman_name",
        "craftsman_email",
        "product_name",
        "product_price",
    ]
    return join_dimension_attributes(star, attributes, "left").select(
        "order_id",
        col("previous_id").alias("previous_order_id"),
        *attributes,
        *ORDER_LIFECYCLE_COLUMNS,
        "load_dttm"
    )


def _onboard_changes(warehouse: Warehouse, job: str) -> DataFrame:
    warehouse.run_once(job, load_changes)
    counts = (
        loading.read_with_actions(warehouse, table).agg(
            lit(table.name).alias("table_name"),
            count_if(col(ACTION_COLUMN) == INSERTED).alias("rows_inserted"),
            count_if(col(ACTION_COLUMN) == UPDATED).alias("rows_updated"),
            count("*").alias("rows_after"),
        )
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, counts)


def onboard_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load only new or changed source rows, which keeps the next refresh small.

    Dimension members with a null in their key are quarantined, and fact rows are never updated.
    Returns the inserted, updated and total row counts per table.
    """
    return _onboard_changes(
        Warehouse(spark, input_dir, output_dir, run_time), "onboard_changes"
    )


def onboard_source_repeatable(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the incremental load twice, with run times one second apart, to demonstrate idempotency."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    first_run_counts = _onboard_changes(warehouse, "first_onboarding").select(
        lit(1).alias("run"), "*"
    )
    warehouse.start_run(warehouse.run_time + timedelta(seconds=1))
    return first_run_counts.union(
        _onboard_changes(warehouse, "second_onboarding").select(
            lit(2).alias("run"), "*"
        )
    )
