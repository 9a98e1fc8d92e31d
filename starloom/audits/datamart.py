"""Validation and reconciliation of the datamart against the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    nullif,
    when,
)

from starloom.functions.calendar import period_or_undated, with_report_period
from starloom.functions.money import money_or_zero, total
from starloom.operators.joins import lookup_join, prefix_columns, key_join_condition
from starloom.plans.constraints import has_violations, violations
from starloom.plans.delta import (
    get_datamart_customers,
    aggregate_by_change_flags,
    get_watermark,
)
from starloom.plans.reports import additive_aggregates, with_money_metrics
from starloom.plans.star import Star, read_star
from starloom.sources.tables import CUSTOMER_COLUMNS, DATAMART
from starloom.sources.warehouse import Warehouse


def datamart_constraint_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List monthly report values that would violate a datamart NOT NULL constraint or overflow their column."""
    star = read_star(spark, input_dir, output_dir)
    # This check only needs to know whether a top category exists, not its value.
    has_category = nullif(count("product_type"), lit(0)).alias("top_product_category")
    monthly = with_money_metrics(
        star.sales()
        .groupBy("customer_id", "order_month")
        .agg(*additive_aggregates(), has_category)
    )
    reports = monthly.join(star.customers, "customer_id").withColumnRenamed(
        "order_month", "report_period"
    )
    return reports.where(has_violations(reports.columns)).select(
        "customer_id",
        period_or_undated("report_period").alias("report_period"),
        inline(violations(reports.columns)),
    )


def datamart_drift_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each datamart row with the warehouse, flagging stale metrics, stale attributes and duplicates."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    star = Star.of(warehouse).dated()
    datamart = warehouse.read(DATAMART)
    key_cols = ["customer_id", "report_period"]

    current = prefix_columns(
        star.customers, "current_", ["customer_id", *CUSTOMER_COLUMNS]
    )
    is_stale = ~coalesce(
        key_join_condition(list(CUSTOMER_COLUMNS), "current_"), lit(False)
    )
    stored = datamart.join(
        current, key_join_condition(["customer_id"], "current_"), "left"
    ).withColumn("attributes_stale", is_stale)

    actual = star.per_customer(
        count("*").alias("orders"), total().alias("money"), by=("order_month",)
    )
    periods = (
        datamart.groupBy(*key_cols)
        .agg(F.min("id").alias("first_id"))
        .join(with_report_period(actual), key_cols, "left")
    )
    spend_diff = col("customer_money") - money_or_zero("money")
    verdict = (
        when(isnull("orders"), "no_orders")
        .when(col("count_order") != col("orders"), "count_differs")
        .when(spend_diff != 0, "money_differs")
        .otherwise("equal")
    )
    return lookup_join(stored, periods, key_cols, "left").select(
        "id",
        *key_cols,
        coalesce("orders", lit(0)).alias("actual_orders"),
        money_or_zero("money").alias("actual_money"),
        spend_diff.alias("money_gap"),
        verdict.alias("verdict"),
        "attributes_stale",
        (col("id") > col("first_id")).alias("is_repeat"),
    )


def _sum_delta_orders() -> Column:
    return F.sum(when(col("in_delta"), col("orders")).otherwise(0)).alias(
        "delta_orders"
    )


def unreported_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find customers with orders but no datamart row, and report how many of their orders the next refresh covers.

    ``refresh_datamart`` aggregates new customers from the delta only, so orders outside the delta are missed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    totals = aggregate_by_change_flags(Star.of(warehouse), get_watermark(warehouse))
    customers = totals.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        _sum_delta_orders(),
        total(when(~col("in_delta"), col("money"))).alias("missed_money"),
    )
    delta_orders = col("delta_orders")
    coverage = (
        when(delta_orders == 0, "none")
        .when(delta_orders == col("orders"), "all")
        .otherwise("some")
    )
    unreported = customers.join(
        get_datamart_customers(warehouse.read(DATAMART)), "customer_id", "left_anti"
    )
    return unreported.withColumn("coverage", coverage)


def recompute_inflation_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how much join fan-out inflates recomputed totals if changed customers are not deduplicated.

    Without deduplication, a customer appears once per (delta order, datamart row) pair, and the join repeats
    each of their orders that many times. The audit multiplies by that factor instead of running the join.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    totals = aggregate_by_change_flags(
        Star.of(warehouse), get_watermark(warehouse), by=["order_month"]
    )
    monthly = totals.groupBy("customer_id", "order_month").agg(
        F.sum("orders").alias("count_order"),
        total("money").alias("customer_money"),
        _sum_delta_orders(),
    )
    fan_out = F.sum("delta_orders").over(Window.partitionBy("customer_id")) * col(
        "datamart_rows"
    )
    existing = monthly.join(
        get_datamart_customers(warehouse.read(DATAMART)), "customer_id"
    ).withColumn("factor", fan_out)
    return existing.where("factor > 1").select(
        "customer_id",
        period_or_undated("order_month").alias("report_period"),
        "factor",
        "count_order",
        "customer_money",
        (col("count_order") * col("factor")).alias("inflated_count"),
        (col("customer_money") * col("factor"))
        .cast("decimal(38,2)")
        .alias("inflated_money"),
    )
