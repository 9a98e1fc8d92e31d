"""Load streaming source orders into the star schema and the monthly datamart.

The stored result does not depend on micro-batch boundaries. A dimension member inserted by the stream
is updated when a later version arrives, and a report that no longer meets the datamart constraints is retracted.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starloom.functions.keys import all_not_null
from starloom.jobs import loading, publishing
from starloom.jobs.monthly import (
    CHANGED_CUSTOMERS,
    MONTHLY_REPORTS,
    stage_monthly_reports,
)
from starloom.operators.joins import semi_join, prefix_columns, key_join_condition
from starloom.operators.merge import (
    ACTION_COLUMN,
    KEPT,
    UPDATED,
    get_changed_rows,
    compute_inserts,
)
from starloom.operators.pruning import build_range_filter
from starloom.plans.constraints import has_violations
from starloom.plans.labels import join_dimension_attributes
from starloom.plans.members import (
    CUSTOMERS,
    DIMENSIONS,
    NATURAL_KEYS,
    PRODUCTS,
    Dimension,
)
from starloom.plans.staging import (
    Source,
    find_invalid_customers,
    with_rejection_reason,
    without_repeats,
)
from starloom.plans.star import Star
from starloom.session import measured
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    DATAMART,
    DRAFT_REPORT_COLUMNS,
    F_ORDER,
    ORDER_LIFECYCLE_COLUMNS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    STAR_TABLES,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import FILES_PER_BATCH, commit_batches

BATCH_ORDERS = Table(
    "stage_batch_orders", {**SOURCE_ORDERS.columns, "reason": "string"}
)

_SUMMARY_COLUMNS = (
    *CUSTOMERS.key,
    "report_period",
    "count_order",
    "customer_money",
    "median_time_order_completed",
)
# Summary metrics for every customer and month computed by the stream, including those the datamart rejects.
STREAMED_REPORTS = Table(
    "streamed_reports",
    {name: DRAFT_REPORT_COLUMNS[name] for name in ("customer_id", *_SUMMARY_COLUMNS)},
    key=publishing.BY_CUSTOMER_AND_PERIOD,
    cluster="customer_id",
)


def _get_streamed_members_table(dimension: Dimension) -> Table:
    """Return the state table holding the latest version of each dimension member inserted by a stream."""
    columns = dimension.table.columns | {
        "recency": dimension.source.columns[dimension.recency]
    }
    return Table(f"streamed_{dimension.name}", columns, key=dimension.table.key)


def _upsert_streamed_members(tx: Transaction, dimension: Dimension) -> None:
    """Upsert staged members that are new to the dimension or supersede a version written by the stream."""
    table = _get_streamed_members_table(dimension)
    key = dimension.key
    id_column = dimension.id_column
    staged = tx.stamped(tx.read(loading.staged_members(dimension))).withColumnRenamed(
        dimension.recency, "recency"
    )
    existing = tx.read(dimension.table).withColumn("recency", lit(None))
    inserts = compute_inserts(
        existing,
        staged,
        key=key,
        id_column=id_column,
        last_id=tx.last_id(dimension.table),
    )

    version_columns = ["recency", *dimension.attributes]
    previous = prefix_columns(
        tx.read_or_empty(table), "old_", table.columns
    ).withColumnRenamed(f"old_{id_column}", id_column)
    is_newer = struct(*version_columns) > struct(
        *(f"old_{name}" for name in version_columns)
    )
    action = when(
        key_join_condition(dimension.attributes, "old_", null_safe=True), KEPT
    ).otherwise(UPDATED)
    updates = (
        staged.join(previous, key_join_condition(key, "old_"))
        .where(is_newer)
        .select(*table.columns, action.alias(ACTION_COLUMN))
    )
    tx.upsert(table, inserts.unionByName(updates))


def _load_orders(tx: Transaction, batch: DataFrame) -> None:
    """Load a micro-batch of source orders into the star schema.

    The batch is staged first because several steps read it, each needing only some of its columns.
    """
    customers = tx.read(SOURCE_CUSTOMERS)
    tx.find_last_ids(*STAR_TABLES)
    tx.replace(
        BATCH_ORDERS,
        with_rejection_reason(batch, find_invalid_customers(Source(batch, customers))),
    )
    staged_orders = tx.read(BATCH_ORDERS)
    valid_orders = staged_orders.where(isnull("reason"))
    loading.quarantine_orders(
        tx, without_repeats(staged_orders.where(isnotnull("reason")))
    )
    batch_customers = measured(
        semi_join(
            customers.where(all_not_null(CUSTOMERS.key)), valid_orders, ["customer_id"]
        )
    )
    # A customer's latest version may have a source ID with no orders in this batch, or in any other.
    all_versions = Source(
        valid_orders, customers.join(batch_customers, list(CUSTOMERS.key), "left_semi")
    )
    for dimension in DIMENSIONS:
        loading.stage_members(tx, dimension, all_versions.rows_of(dimension))
    for dimension in DIMENSIONS:
        _upsert_streamed_members(tx, dimension)
    for dimension in DIMENSIONS:
        tx.upsert(
            dimension.table,
            get_changed_rows(
                tx.written(_get_streamed_members_table(dimension).plus(action="string"))
            ),
        )
    loading.stage_orders_from_staged_members(tx, Source(valid_orders, batch_customers))
    loading.append_new_orders(tx)


def stream_onboard_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream new source orders into the fact table, inserting any missing dimension members.

    Members from other loads are left unchanged, and orders whose keys cannot be resolved are quarantined.
    Returns the fact rows added since the stream first ran, with their natural keys.
    """
    job_name = "stream_onboard_orders"
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = warehouse.inputs.stream(SOURCE_ORDERS, files_per_batch)
    commit_batches(warehouse, job_name, orders, _load_orders, poll_seconds)
    initial_max_id = (
        warehouse.before(job_name).read(F_ORDER).agg(F.max("order_id")).first()[0] or 0
    )
    new_orders = Star.of(warehouse).where(col("order_id") > initial_max_id)
    return join_dimension_attributes(new_orders, NATURAL_KEYS).select(
        "order_id", *NATURAL_KEYS, *ORDER_LIFECYCLE_COLUMNS
    )


def _get_affected_orders(tx: Transaction) -> DataFrame:
    """Return the batch's new orders plus existing orders for products whose category it updated."""
    updated_products = tx.written(PRODUCTS.table.plus(action="string")).where(
        col(ACTION_COLUMN) == UPDATED
    )
    if updated_products.isEmpty():
        return tx.written(F_ORDER)
    return tx.written(F_ORDER).unionByName(
        tx.read(F_ORDER).join(updated_products, "product_id", "left_semi")
    )


def _publish_reports(tx: Transaction, before: Snapshot, range_filter: Column) -> None:
    """Publish valid reports. For each rejected report, revert that customer's month to its pre-stream state."""
    key = list(publishing.BY_CUSTOMER_AND_PERIOD)
    reports = tx.read(MONTHLY_REPORTS)
    existing = tx.read(DATAMART).where(range_filter)
    retracted_ids = measured(
        existing.join(
            reports.where(has_violations(reports.columns)), key, "left_semi"
        ).select("id")
    )
    restored = (
        before.read(DATAMART).where(range_filter).join(retracted_ids, "id", "left_semi")
    )
    changes = publishing.compute_report_changes(tx, existing, reports, key).unionByName(
        restored, allowMissingColumns=True
    )
    tx.upsert(DATAMART, changes, removed=retracted_ids)
    publishing.validate_written_ids(tx, existing)


def _load_and_report(before: Snapshot, tx: Transaction, batch: DataFrame) -> None:
    _load_orders(tx, batch)
    orders_by_customer = _get_affected_orders(tx).groupBy("customer_id")
    tx.replace(
        CHANGED_CUSTOMERS,
        orders_by_customer.agg(F.max("load_dttm").alias("changed_at")),
    )
    tx.find_last_ids(DATAMART)
    range_filter = build_range_filter(tx.read(CHANGED_CUSTOMERS), "customer_id")
    stage_monthly_reports(tx, Star.of(tx).where(range_filter))
    tx.upsert(STREAMED_REPORTS, tx.read(MONTHLY_REPORTS))
    _publish_reports(tx, before, range_filter)


def stream_source_to_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load streaming source orders and publish all monthly reports of the affected customers in the same commit.

    Returns the summary metrics of these customers' latest reports, including those rejected by the
    datamart.
    """
    job_name = "stream_source_to_datamart"
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = warehouse.inputs.stream(SOURCE_ORDERS, files_per_batch)
    commit_batches(
        warehouse,
        job_name,
        orders,
        partial(_load_and_report, warehouse.before(job_name)),
        poll_seconds,
    )
    return warehouse.read_or_empty(STREAMED_REPORTS).select(*_SUMMARY_COLUMNS)
