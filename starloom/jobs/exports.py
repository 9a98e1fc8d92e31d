"""Full reports, partitioned by period so that each period can be read independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, greatest

from starloom.functions.calendar import with_report_period
from starloom.plans.delta import ALL_LOAD_TIMES
from starloom.plans.reports import (
    materialize_sales,
    preaggregate_monthly,
    compute_monthly_metrics,
    build_monthly_report,
)
from starloom.plans.star import Star
from starloom.session import scratch
from starloom.sources.tables import (
    BY_REPORT_PERIOD,
    DRAFT_REPORT_COLUMNS,
    ORDER_LIFECYCLE_COLUMNS,
    Table,
)
from starloom.sources.warehouse import Warehouse

CUSTOMER_REPORT = Table(
    "monthly_customer_report", DRAFT_REPORT_COLUMNS, month=BY_REPORT_PERIOD
)
CRAFTSMAN_REPORT = Table(
    "monthly_craftsman_report",
    {
        "craftsman_id": "bigint",
        "report_period": "string",
        "craftsman_name": "string",
        "count_order": "bigint",
        "customers": "bigint",
        "order_money": "decimal(25,2)",
        "platform_money": "decimal(25,2)",
        "craftsman_money": "decimal(25,2)",
        "median_time_order_completed": "decimal(10,1)",
        "count_order_done": "bigint",
        "count_order_not_done": "bigint",
        "top_product_category": "string",
    },
    month=BY_REPORT_PERIOD,
)
WIDE_ORDERS = Table(
    "wide_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "customer_name": "string",
        "customer_email": "string",
        "craftsman_id": "bigint",
        "craftsman_name": "string",
        "product_id": "bigint",
        "product_name": "string",
        "product_type": "string",
        "product_price": "decimal(15,2)",
        **ORDER_LIFECYCLE_COLUMNS,
        "diff_order_date": "int",
        "report_period": "string",
        "changed_at": "timestamp_ntz",
    },
    month=BY_REPORT_PERIOD,
)


def monthly_customer_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report spend, commission, order counts by status, completion time and favourites per customer and month.

    No rows are rejected; missing attributes and metrics remain null.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    star = Star.of(warehouse).dated()
    with scratch(spark):
        return warehouse.store(
            CUSTOMER_REPORT,
            build_monthly_report(materialize_sales(star.sales()), star.customers),
        )


def craftsman_monthly_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report sales, net earnings, distinct customers, completion time and top category per craftsman and month."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    star = Star.of(warehouse).dated()
    orders = star.orders()
    key = ["craftsman_id", "order_month"]
    metrics = compute_monthly_metrics(
        preaggregate_monthly(orders, "craftsman_id"), "craftsman_id"
    )
    customer_counts = orders.groupBy(*key).agg(
        count_distinct("customer_id").alias("customers")
    )
    report = with_report_period(
        metrics.join(star.craftsmen, "craftsman_id").join(customer_counts, key)
    )
    revenue_columns = {
        "order_money": col("customer_money"),
        "craftsman_money": expr("customer_money - platform_money"),
    }
    return warehouse.store(CRAFTSMAN_REPORT, report.withColumns(revenue_columns))


def order_star_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all orders with their dimension attributes as one denormalised table, including undated orders."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = (
        Star.of(warehouse).orders().withColumn("changed_at", greatest(*ALL_LOAD_TIMES))
    )
    return warehouse.store(WIDE_ORDERS, orders)
