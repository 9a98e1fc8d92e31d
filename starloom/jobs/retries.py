"""Quarantine orders with late-arriving dimension members and release them once those members are loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by

from starloom.jobs import loading
from starloom.jobs.merges import LANDED_ORDERS
from starloom.operators.codes import encode_keys
from starloom.operators.joins import prefix_columns, key_join_condition
from starloom.plans.members import DIMENSIONS, NATURAL_KEYS
from starloom.plans.staging import (
    Source,
    deduplicate_stored_rows,
    build_craftsman_product_lookups,
    build_key_lookup,
    find_pending_orders,
    with_surrogate_keys,
)
from starloom.session import measured
from starloom.sources.tables import (
    F_ORDER,
    FACT_KEY,
    ORDER_LIFECYCLE_COLUMNS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

LANDED_CUSTOMERS = Table(
    "landed_customers", {**SOURCE_CUSTOMERS.columns, "copies": "bigint"}
)

_KEY_COLUMNS = {
    name: (SOURCE_CUSTOMERS.columns | SOURCE_ORDERS.columns)[name]
    for name in NATURAL_KEYS
}
WAITING_ORDERS = Table(
    "quarantine_waiting_orders",
    {
        "source_customer_id": "bigint",
        **_KEY_COLUMNS,
        **ORDER_LIFECYCLE_COLUMNS,
        "waited_for": "string",
    },
)
RELEASED_ORDERS = Table(
    "stage_released_orders", {**WAITING_ORDERS.columns, "order_id": "bigint"}
)


def _land_source(tx: Transaction) -> None:
    source = Source.of(tx)
    tx.replace(LANDED_ORDERS, deduplicate_stored_rows(source.orders))
    tx.replace(LANDED_CUSTOMERS, deduplicate_stored_rows(source.customers))


def _read_landed_source(tx: Transaction) -> Source:
    return Source(
        *(df.drop("copies") for df in tx.read_all(LANDED_ORDERS, LANDED_CUSTOMERS))
    )


def _load_or_quarantine_orders(tx: Transaction) -> None:
    source, (customers, *other_dims) = _read_landed_source(tx), loading.read_dimensions(
        tx
    )
    tx.find_last_ids(F_ORDER)
    lookups = build_craftsman_product_lookups(source.orders, *other_dims)
    loading.stage_orders(tx, source, customers, lookups)
    pending = find_pending_orders(source, customers, lookups).select(
        *WAITING_ORDERS.columns
    )
    already_pending = tx.read_or_empty(WAITING_ORDERS).withColumn("is_new", lit(False))
    by_order = already_pending.union(pending.select("*", lit(True))).groupBy(
        *pending.drop("waited_for").columns
    )
    tx.replace(
        WAITING_ORDERS, by_order.agg(min_by("waited_for", "is_new").alias("waited_for"))
    )
    loading.merge_staged_orders(tx, null_safe=True)


def _merge_dimensions(tx: Transaction) -> None:
    source = _read_landed_source(tx)
    for dimension in DIMENSIONS:
        loading.stage_members(tx, dimension, source.rows_of(dimension))
    tx.find_last_ids(*(dimension.table for dimension in DIMENSIONS))
    loading.merge_staged_members(tx, DIMENSIONS)


def _release_waiting_orders(tx: Transaction) -> None:
    """Retry the key lookups for quarantined orders and load those that now resolve.

    Each order is carried through the lookups as a compact row key, and its string columns are only
    joined back at the end.
    """
    tx.find_last_ids(F_ORDER)
    pending = tx.read_or_empty(WAITING_ORDERS)
    lookups = [
        build_key_lookup(pending, df, dimension)
        for dimension, df in zip(DIMENSIONS, loading.read_dimensions(tx))
    ]
    row_key, pending_keys = encode_keys(pending, pending.columns, "ticket")
    pending = pending.withColumn("ticket", row_key)
    resolved = measured(
        with_surrogate_keys(pending, lookups).select("ticket", *FACT_KEY)
    )
    tx.replace(loading.STAGED_ORDERS, resolved.select(*FACT_KEY).distinct())
    unresolved_keys = measured(pending_keys.join(resolved, "ticket", "left_anti"))
    tx.replace(WAITING_ORDERS, pending.join(unresolved_keys, "ticket", "left_semi"))
    loading.append_new_orders(tx)
    inserted = prefix_columns(
        tx.written(F_ORDER), "new_", ["order_id", *FACT_KEY]
    ).withColumnRenamed("new_order_id", "order_id")
    released = resolved.join(
        inserted, key_join_condition(FACT_KEY, "new_", null_safe=True), "left"
    ).select("ticket", "order_id")
    tx.replace(RELEASED_ORDERS, pending.join(released, "ticket"))


def _run_retry(warehouse: Warehouse) -> DataFrame:
    warehouse.run_once("release_waiting_orders", _release_waiting_orders)
    released, pending = warehouse.read_all(RELEASED_ORDERS, WAITING_ORDERS)
    released = released.select(
        *pending.columns, lit(True).alias("released"), "order_id"
    )
    return released.union(pending.select("*", lit(False), lit(None)))


def release_waiting_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Move quarantined orders into the fact table if all three of their dimension keys now resolve.

    Other orders stay quarantined, and the source is not read. Released orders are stamped with the run
    time so the next refresh picks them up. Returns every order that was pending, with the ID of its new
    fact row, or null if it is still unresolved or was already in the fact table.
    """
    return _run_retry(Warehouse(spark, input_dir, output_dir, run_time))


def retry_quarantined_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load orders whose dimension keys resolve and quarantine the rest, then merge the dimensions and retry.

    The source is landed once, and each step commits separately. Returns every order that was quarantined,
    its first missing dimension member (``waited_for``) and whether it has been ``released``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("land_source", _land_source)
    warehouse.run_once("load_landed_orders", _load_or_quarantine_orders)
    warehouse.run_once("merge_landed_members", _merge_dimensions)
    return _run_retry(warehouse)
