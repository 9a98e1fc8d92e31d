"""Standalone jobs for each source load step, used to load or repair one table at a time."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.calendar import timestamp_literal
from starloom.jobs import loading
from starloom.plans.members import CRAFTSMEN, CUSTOMERS, PRODUCTS, Dimension
from starloom.plans.staging import (
    Source,
    deduplicate_stored_rows,
    build_craftsman_product_lookups,
    find_incomplete_key_orders,
    find_unresolved_orders,
    without_repeats,
)
from starloom.session import ZSTD_WRITE_OPTIONS, is_broadcastable, measured
from starloom.sources.tables import F_ORDER, SOURCE_ORDERS, Table
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

LANDED_ORDERS = Table("landed_orders", {**SOURCE_ORDERS.columns, "copies": "bigint"})


def land_source_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the source orders, dropping exact duplicates and recording each row's occurrence count."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.store(
        LANDED_ORDERS, deduplicate_stored_rows(warehouse.read(SOURCE_ORDERS))
    )


def unresolved_source_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Quarantine source orders that the key lookups would silently drop, recording the reason."""
    job = "unresolved_source_orders"
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once(job, _quarantine_unkeyed)
    is_current_run = (col("job") == job) & (
        col("load_dttm") == timestamp_literal(warehouse.run_time)
    )
    return (
        warehouse.read(loading.QUARANTINED_ORDERS)
        .where(is_current_run)
        .drop("job", "load_dttm")
    )


def _quarantine_unkeyed(tx: Transaction) -> None:
    loading.quarantine_orders(tx, find_incomplete_key_orders(Source.of(tx)))


def merge_dimension(tx: Transaction, dimension: Dimension) -> None:
    loading.stage_members(tx, dimension, tx.read(dimension.source))
    tx.find_last_ids(dimension.table)
    loading.merge_staged_members(tx, [dimension])


def _merge_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    warehouse.run_once(
        f"merge_{dimension.table.name}", partial(merge_dimension, dimension=dimension)
    )
    return loading.read_with_actions(warehouse, dimension.table)


def merge_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert source customers into the customer dimension on name and email, preserving surrogate keys.

    If a customer has multiple versions, the one with the highest source ID is used. Returns the full
    dimension with the ``action`` taken on each row.
    """
    return _merge_dimension(
        Warehouse(spark, input_dir, output_dir, run_time), CUSTOMERS
    )


def merge_craftsmen(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert craftsmen from the source orders into the craftsman dimension on name and email.

    If a craftsman has multiple versions, the one from the latest order is used. Returns the full
    dimension with the ``action`` taken on each row.
    """
    return _merge_dimension(
        Warehouse(spark, input_dir, output_dir, run_time), CRAFTSMEN
    )


def merge_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert products from the source orders into the product dimension.

    The natural key is name, description and price, so a price change creates a new product and existing
    orders keep their value. Returns the full dimension with the ``action`` taken on each row.
    """
    return _merge_dimension(Warehouse(spark, input_dir, output_dir, run_time), PRODUCTS)


def resolve_order_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage source orders with natural keys resolved to surrogate keys, without merging dimensions first."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("resolve_order_keys") as tx:
        source, (customers, *other_dims) = Source.of(tx), loading.read_dimensions(tx)
        loading.stage_orders(
            tx,
            source,
            customers,
            build_craftsman_product_lookups(source.orders, *other_dims),
        )
    return warehouse.read(loading.STAGED_ORDERS)


def _materialize_landed_orders(orders: DataFrame) -> DataFrame:
    """Materialize the orders, then deduplicate them.

    Wide order rows are much smaller on disk than in a shuffle, and few of them are duplicates.
    """
    return deduplicate_stored_rows(measured(orders, **ZSTD_WRITE_OPTIONS))


def _merge_orders(warehouse: Warehouse, null_safe: bool) -> DataFrame:
    def upsert_orders(tx: Transaction) -> None:
        source, (customers, *other_dims) = Source.of(tx), loading.read_dimensions(tx)
        tx.find_last_ids(F_ORDER)
        lookups = build_craftsman_product_lookups(source.orders, *other_dims)
        loading.stage_orders(tx, source, customers, lookups)
        deduplicate = (
            without_repeats
            if is_broadcastable(source.orders)
            else _materialize_landed_orders
        )
        loading.quarantine_orders(
            tx,
            find_unresolved_orders(
                source, customers, *other_dims, lookups, deduplicate
            ),
        )
        loading.merge_staged_orders(tx, null_safe)

    warehouse.run_once(
        "merge_orders_null_safe" if null_safe else "merge_orders", upsert_orders
    )
    return loading.read_with_actions(warehouse, F_ORDER)


def merge_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert source orders into the fact table using standard SQL equality.

    An order with a null in its merge key never matches and is reinserted. Dimensions are not modified;
    orders that reference a missing dimension member are quarantined. Returns the full fact table with
    the ``action`` taken on each row.
    """
    return _merge_orders(
        Warehouse(spark, input_dir, output_dir, run_time), null_safe=False
    )


def merge_orders_null_safe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert source orders into the fact table using null-safe equality.

    Unfinished orders match their existing rows. Otherwise identical to ``merge_orders``.
    """
    return _merge_orders(
        Warehouse(spark, input_dir, output_dir, run_time), null_safe=True
    )
