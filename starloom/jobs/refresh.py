"""Jobs for the datamart that has one report per customer, covering their latest month.

A refresh extracts the delta, builds reports for new customers from the delta alone, recomputes existing
customers from their full history, publishes both sets of reports and logs the load date.

Each step is also a standalone job that reads the staging tables written by earlier steps, so all six
scheduled tasks share one delta. If a staging table is not available, the step falls back to the
warehouse tables.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from starloom.functions.calendar import (
    INITIAL_WATERMARK,
    date_literal,
    midnight_literal,
)
from starloom.jobs import publishing
from starloom.jobs.loading import read_with_actions
from starloom.jobs.onboarding import load_source
from starloom.operators.codes import is_unique
from starloom.operators.merge import get_changed_rows
from starloom.plans.constraints import has_violations
from starloom.plans.delta import (
    DIMENSION_LOAD_TIMES,
    changed_orders,
    changed_since,
    delta,
    get_existing_customers,
    latest_load_time,
    get_watermark,
)
from starloom.plans.reports import materialize_sales, build_latest_month_report
from starloom.plans.star import Star
from starloom.session import is_broadcastable, measured
from starloom.sources.readers import create_empty_df
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    CUSTOMER_COLUMNS,
    D_CUSTOMER,
    DATAMART,
    DRAFT_REPORT_COLUMNS,
    LOAD_DATES,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

DELTA = Table(
    "stage_delta",
    {
        "customer_id": "bigint",
        **CUSTOMER_COLUMNS,
        "order_id": "bigint",
        "product_id": "bigint",
        "product_price": "decimal(15,2)",
        "product_type": "string",
        "diff_order_date": "int",
        "order_status": "string",
        "craftsman_id": "bigint",
        "report_period": "string",
        "exist_customer_id": "bigint",
        **dict.fromkeys(DIMENSION_LOAD_TIMES, "timestamp_ntz"),
    },
)
# The stored delta includes row counts to avoid rereading the datamart when listing existing customers.
_DELTA_WITH_COUNTS = DELTA.plus(datamart_rows="bigint")
KNOWN_CUSTOMERS = Table(
    "stage_known_customers",
    {"customer_id": "bigint", "delta_orders": "bigint", "datamart_rows": "bigint"},
)
# Staged reports follow the product dimension's naming ("type") for the top category column.
_STAGED_REPORT = {
    name.replace("_category", "_type"): dtype
    for name, dtype in DRAFT_REPORT_COLUMNS.items()
}
NEW_REPORTS = Table("stage_new_reports", _STAGED_REPORT)
CHANGED_REPORTS = Table("stage_changed_reports", _STAGED_REPORT)

_LATEST_LOADS = dict(
    zip(
        ("max_craftsman_load", "max_customer_load", "max_product_load"),
        DIMENSION_LOAD_TIMES,
    )
)
DELTA_SUMMARY = Table(
    "stage_delta_summary",
    {
        "previous_watermark": "date",
        "delta_orders": "bigint",
        **dict.fromkeys(_LATEST_LOADS, "timestamp_ntz"),
    },
)


def _has_pending_delta(tables: Snapshot) -> bool:
    """Return True if a delta has been staged but not yet published."""
    return tables.is_newer(DELTA, DATAMART, LOAD_DATES)


def _is_staged(tables: Snapshot, stage: Table) -> bool:
    """Return True if the staging table was built from the pending delta."""
    return _has_pending_delta(tables) and not tables.is_newer(DELTA, stage)


def _compute_current_delta(tables: Snapshot) -> DataFrame:
    if _has_pending_delta(tables):
        return tables.read(_DELTA_WITH_COUNTS).withColumn(
            "order_month", to_date("report_period")
        )
    return delta(Star.of(tables), tables.read(DATAMART), get_watermark(tables))


def _stage_reports(
    tx: Transaction, table: Table, sales: DataFrame, customers: DataFrame
) -> None:
    tx.replace(table, build_latest_month_report(sales, customers).toDF(*table.columns))


def stage_delta(tx: Transaction) -> None:
    watermark = get_watermark(tx)
    tx.mark_staged(watermark)
    tx.replace(_DELTA_WITH_COUNTS, delta(Star.of(tx), tx.read(DATAMART), watermark))


def stage_known_customers(tx: Transaction) -> None:
    tx.replace(KNOWN_CUSTOMERS, get_existing_customers(_compute_current_delta(tx)))


def stage_new_reports(tx: Transaction) -> None:
    """Stage reports for new customers. A pending delta supplies all inputs, including customer attributes."""
    orders = _compute_current_delta(tx).where(isnull("exist_customer_id"))
    if _has_pending_delta(tx):
        _stage_reports(
            tx,
            NEW_REPORTS,
            orders,
            orders.select("customer_id", *CUSTOMER_COLUMNS).distinct(),
        )
    else:
        _stage_reports(tx, NEW_REPORTS, materialize_sales(orders), tx.read(D_CUSTOMER))


def _recompute_reports(star: Star, customers: DataFrame) -> DataFrame:
    star = star.for_customers(customers)
    return build_latest_month_report(materialize_sales(star.sales()), star.customers)


def _build_changed_reports(tx: Transaction) -> DataFrame:
    """Recompute reports for changed existing customers, reusing the delta where possible.

    If a customer's dimension row changed, the delta already contains their full joined history. Reusing
    it avoids shuffling a large star schema, but requires a delta written in this transaction and unique
    customer IDs in the dimension.
    """
    star = Star.of(tx)
    existing_customers = tx.read(KNOWN_CUSTOMERS)
    if (
        not tx.writes(DELTA)
        or is_broadcastable(star.facts)
        or not is_unique(star.customers, "customer_id")
    ):
        return _recompute_reports(star, existing_customers)
    watermark = midnight_literal(date.fromisoformat(tx.commit.staged_since))
    updated_customers = star.customers.where(col("load_dttm") > watermark)
    order_history = _compute_current_delta(tx).where(
        isnotnull("exist_customer_id") & (col("customer_load_dttm") > watermark)
    )
    remaining_customers = measured(
        existing_customers.select("customer_id").join(
            updated_customers, "customer_id", "left_anti"
        )
    )
    return build_latest_month_report(order_history, updated_customers).union(
        _recompute_reports(star, remaining_customers)
    )


def stage_changed_reports(tx: Transaction) -> None:
    """Stage recomputed reports for changed existing customers.

    ``KNOWN_CUSTOMERS`` has no duplicates, so each order is counted exactly once.
    """
    if not _is_staged(tx, KNOWN_CUSTOMERS):
        stage_known_customers(tx)
    tx.replace(
        CHANGED_REPORTS, _build_changed_reports(tx).toDF(*CHANGED_REPORTS.columns)
    )


def read_staged_reports(tables: Snapshot) -> DataFrame:
    return (
        tables.read(NEW_REPORTS)
        .union(tables.read(CHANGED_REPORTS))
        .toDF(*DRAFT_REPORT_COLUMNS)
    )


def publish_stages(tx: Transaction) -> None:
    """Build any missing or stale staging tables, then publish the new and changed reports."""
    tx.find_last_ids(DATAMART, LOAD_DATES)
    for stage, build_stage in STAGES.items():
        if not _is_staged(tx, stage):
            build_stage(tx)
    publishing.publish_reports(tx, read_staged_reports(tx), publishing.BY_CUSTOMER)
    tx.mark_published()


STAGES = {
    DELTA: stage_delta,
    KNOWN_CUSTOMERS: stage_known_customers,
    NEW_REPORTS: stage_new_reports,
    CHANGED_REPORTS: stage_changed_reports,
}


def _refresh(tx: Transaction) -> None:
    stage_delta(tx)
    publish_stages(tx)
    publishing.log_load_date(tx, tx.read(DELTA), DIMENSION_LOAD_TIMES)


def refresh_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply the changes since the last load and return the full datamart.

    The reports and load date are committed atomically, so a failure cannot lose a change or publish it twice.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("refresh_datamart", _refresh)
    return warehouse.read(DATAMART)


def source_to_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Onboard the source and then refresh the datamart from the merged warehouse.

    A restart with the same run time skips any step that has already committed. Returns key metrics
    for the source's customers, including those whose reports were rejected.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("onboard_source", load_source)
    warehouse.run_once("refresh_datamart", _refresh)
    loaded_customers = get_changed_rows(read_with_actions(warehouse, D_CUSTOMER))
    loaded_customers = loaded_customers.select(
        "customer_id", col("previous_id").alias("previous_customer_id")
    )
    summary_columns = [
        "report_period",
        "count_order",
        "count_order_done",
        "customer_money",
        "platform_money",
    ]
    reports = read_staged_reports(warehouse).join(loaded_customers, "customer_id")
    return reports.select(
        "previous_customer_id", "customer_name", "customer_email", *summary_columns
    )


def _reset(warehouse: Warehouse) -> None:
    with warehouse.transaction("reset_datamart") as tx:
        for table in (DATAMART, LOAD_DATES):
            tx.replace(table, create_empty_df(tx.spark, table))


def reset_datamart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically truncate the datamart and its load log so the next refresh is a full load."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    _reset(warehouse)
    return warehouse.read(DATAMART)


def rebuild_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Reset the datamart and repopulate it with a full load.

    Every customer is new and the delta covers the entire star schema, so the delta is not staged.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    if warehouse.is_due("rebuild_datamart"):
        _reset(warehouse)
        with warehouse.transaction("rebuild_datamart") as tx:
            tx.find_last_ids(DATAMART, LOAD_DATES)
            tx.mark_staged(INITIAL_WATERMARK)
            star = Star.of(tx)
            loaded_at = greatest(*DIMENSION_LOAD_TIMES).alias("loaded_at")
            orders = materialize_sales(
                star.orders().where(changed_since(INITIAL_WATERMARK)), loaded_at
            )
            _stage_reports(tx, NEW_REPORTS, orders, star.customers)
            publishing.log_load_date(tx, orders, ["loaded_at"])
            publishing.replace_reports(
                tx, tx.read(NEW_REPORTS).toDF(*DRAFT_REPORT_COLUMNS)
            )
            tx.mark_published()
    return warehouse.read(DATAMART)


def extract_delta(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage orders whose fact or dimension rows were inserted or updated since the last load."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("extract_delta") as tx:
        stage_delta(tx)
    return warehouse.read(DELTA)


def changed_known_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the customers whose datamart rows must be recomputed."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("changed_known_customers") as tx:
        stage_known_customers(tx)
    return warehouse.read(KNOWN_CUSTOMERS)


def new_customer_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a report for each changed customer not yet in the datamart, using only the delta."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("new_customer_report") as tx:
        stage_new_reports(tx)
    return warehouse.read(NEW_REPORTS)


def changed_customer_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a report for each changed customer already in the datamart, using their full history."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("changed_customer_report") as tx:
        stage_changed_reports(tx)
    return warehouse.read(CHANGED_REPORTS)


def publish_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the staged reports for changed customers without updating the load log.

    Returns the action taken on each customer's report: insert, update or reject.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("publish_datamart", publish_stages)
    is_rejected = has_violations(list(DRAFT_REPORT_COLUMNS))
    reports = read_staged_reports(warehouse).join(
        warehouse.read(KNOWN_CUSTOMERS), "customer_id", "left"
    )
    return reports.select(
        "customer_id",
        when(is_rejected, "reject")
        .when(isnull("datamart_rows"), "insert")
        .otherwise("update")
        .alias("action"),
        when(is_rejected, 0)
        .otherwise(coalesce("datamart_rows", lit(1)))
        .alias("rows_written"),
        "report_period",
        "count_order",
        "customer_money",
    )


def log_delta(tx: Transaction) -> None:
    """Summarize the delta and log its load date.

    Uses the staged delta if available, since the star schema may contain newer, unpublished changes.
    """
    tx.find_last_ids(LOAD_DATES)
    if tx.is_newer(DELTA, LOAD_DATES):
        watermark = date.fromisoformat(tx.commit.staged_since)
        orders = tx.read(DELTA)
    else:
        watermark = get_watermark(tx)
        orders = changed_orders(Star.of(tx), watermark)
    summary = orders.agg(
        date_literal(watermark).alias("previous_watermark"),
        count("*").alias("delta_orders"),
        *(
            latest_load_time([column], tx.run_time).alias(name)
            for name, column in _LATEST_LOADS.items()
        ),
    )
    tx.replace(DELTA_SUMMARY, summary)
    publishing.log_load_date(tx, tx.read(DELTA_SUMMARY), list(_LATEST_LOADS))


def advance_load_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Log the delta's latest dimension load date as the next watermark and return a summary of its inputs.

    Fact load times are ignored, so the date may be earlier than the current watermark. In that case
    it is still logged, but the watermark does not change.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("advance_load_date", log_delta)
    return warehouse.read(DELTA_SUMMARY).select(
        "*",
        greatest(*_LATEST_LOADS).cast("date").alias("new_load_date"),
        warehouse.read(LOAD_DATES).agg(count("*")).scalar().alias("log_rows"),
    )
