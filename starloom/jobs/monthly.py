"""Jobs for the monthly datamart, which has one report per customer per month.

Changed customers are always recomputed from their full history, so their rows match a full rebuild
and refreshes are idempotent.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, greatest

from starloom.functions.calendar import INITIAL_WATERMARK, to_period, periods_between
from starloom.jobs import publishing
from starloom.plans.delta import ALL_LOAD_TIMES, changed_orders, get_watermark
from starloom.plans.reports import materialize_sales, build_monthly_report
from starloom.plans.star import Star
from starloom.session import measured
from starloom.sources.tables import (
    DATAMART,
    DRAFT_REPORT_COLUMNS,
    F_ORDER,
    LOAD_DATES,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

CHANGED_CUSTOMERS = Table(
    "stage_changed_customers", {"customer_id": "bigint", "changed_at": "timestamp_ntz"}
)
MONTHLY_REPORTS = Table("stage_monthly_reports", DRAFT_REPORT_COLUMNS)

_STAGE = "stage_monthly_reports"
_PUBLISH = "refresh_monthly_datamart"


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in a failure recovery simulation."""


def stage_monthly_reports(tx: Transaction, star: Star) -> None:
    """Recompute and stage all monthly reports for the customers in ``CHANGED_CUSTOMERS``."""
    changed_star = star.dated().for_customers(tx.read(CHANGED_CUSTOMERS))
    tx.replace(
        MONTHLY_REPORTS,
        build_monthly_report(
            materialize_sales(changed_star.sales()), changed_star.customers
        ),
    )


def publish_monthly_reports(tx: Transaction) -> None:
    publishing.publish_reports(
        tx, tx.read(MONTHLY_REPORTS), publishing.BY_CUSTOMER_AND_PERIOD
    )
    tx.mark_published()


def _stage_reports(warehouse: Warehouse) -> None:
    """Stage the reports in a separate commit so a restart does not have to recompute them."""
    if warehouse.ends_with(_STAGE):
        return
    with warehouse.transaction(_STAGE) as tx:
        star, watermark = Star.of(tx), get_watermark(tx)
        tx.mark_staged(watermark)
        changes_by_customer = changed_orders(star.dated(), watermark).groupBy(
            "customer_id"
        )
        tx.replace(
            CHANGED_CUSTOMERS,
            changes_by_customer.agg(
                F.max(greatest(*ALL_LOAD_TIMES)).alias("changed_at")
            ),
        )
        tx.find_last_ids(DATAMART, LOAD_DATES)
        stage_monthly_reports(tx, star)


def refresh_monthly_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Recompute all months for customers changed since the last load and return the full datamart.

    The datamart and the new load date, which accounts for fact load times, are committed atomically.
    A restart with the same run time resumes from the staged reports.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    if warehouse.is_due(_PUBLISH):
        _stage_reports(warehouse)
        with warehouse.transaction(_PUBLISH) as tx:
            publish_monthly_reports(tx)
            publishing.log_load_date(tx, tx.read(CHANGED_CUSTOMERS), ["changed_at"])
    return warehouse.read(DATAMART)


def _rebuild_reports(tx: Transaction) -> None:
    tx.find_last_ids(DATAMART, LOAD_DATES)
    tx.mark_staged(INITIAL_WATERMARK)
    star = Star.of(tx).dated()
    loaded_at = greatest(
        *(name for name in ALL_LOAD_TIMES if name != "customer_load_dttm")
    )
    sales = materialize_sales(star.sales(), loaded_at.alias("loaded_at"))
    tx.replace(MONTHLY_REPORTS, build_monthly_report(sales, star.customers))
    customer_load_times = star.with_customers(
        sales.groupBy("customer_id").agg(F.max("loaded_at").alias("loaded_at"))
    )
    tx.replace(
        LOAD_DATES,
        publishing.build_load_log_row(
            tx, customer_load_times, ["loaded_at", "customer_load_dttm"]
        ),
    )
    publishing.replace_reports(tx, tx.read(MONTHLY_REPORTS))
    tx.mark_published()


def rebuild_monthly_datamart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the datamart for all customers and months, and reinitialize the load log.

    Both are committed atomically, so readers see the old datamart until the new one is complete.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once("rebuild_monthly_datamart", _rebuild_reports)
    return warehouse.read(DATAMART)


def resume_refresh_after_stop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Simulate a failure during a monthly refresh, restart it and return totals per period.

    The first attempt fails after writing the datamart files but before logging the load date. Readers
    still see the old datamart at that point, and the retry recovers using only the state persisted in
    the output directory.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    if warehouse.is_due(_PUBLISH):
        _stage_reports(warehouse)
        with suppress(_SimulatedFailure), warehouse.transaction(_PUBLISH) as tx:
            publish_monthly_reports(tx)
            raise _SimulatedFailure
    datamart = refresh_monthly_datamart(
        spark, input_dir, warehouse.output.path, warehouse.run_time
    )
    return datamart.groupBy("report_period").agg(
        count("*").alias("datamart_rows"),
        count_distinct("customer_id").alias("customers"),
        F.sum("count_order").alias("count_order"),
        F.sum("customer_money").alias("customer_money"),
    )


def backfill_report_periods(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    first_period: str = "2023-10",
    last_period: str = "2023-12",
) -> DataFrame:
    """Backfill a range of periods from the warehouse, ignoring the watermark, and return the full datamart.

    Rows in those periods are overwritten and get new IDs. Other periods and the load log are unchanged.
    """
    periods = periods_between(first_period, last_period)

    def overwrite_periods(tx: Transaction) -> None:
        tx.find_last_ids(DATAMART)
        customer_ids = measured(
            tx.read(F_ORDER, periods).select("customer_id").distinct()
        )
        star = Star.of(tx).dated().for_customers(customer_ids)
        sales_history = materialize_sales(star.sales())
        period_sales = sales_history.where(to_period("order_month").isin(periods))
        tx.replace(
            MONTHLY_REPORTS,
            build_monthly_report(period_sales, star.customers, sales_history),
        )
        publishing.replace_reports(tx, tx.read(MONTHLY_REPORTS), periods)

    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once(f"backfill {periods[0]} to {periods[-1]}", overwrite_periods)
    return warehouse.read(DATAMART)
