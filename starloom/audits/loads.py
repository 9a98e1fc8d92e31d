"""Audits of load history and of changes pending for the next incremental refresh."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    to_date,
    when,
)

from starloom.functions.calendar import (
    INITIAL_WATERMARK,
    date_literal,
    midnight_literal,
    to_period,
    with_report_period,
)
from starloom.functions.money import money_or_zero, total
from starloom.plans.delta import (
    CHANGE_FLAGS,
    get_datamart_customers,
    aggregate_by_change_flags,
    get_watermark,
)
from starloom.plans.star import Star
from starloom.sources.tables import DATAMART, LOAD_DATES, STAR_TABLES
from starloom.sources.warehouse import Warehouse


def delta_change_causes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down the next refresh's order and customer counts by which of the four star tables changed."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    customers = aggregate_by_change_flags(Star.of(warehouse), get_watermark(warehouse))
    customers = customers.join(
        get_datamart_customers(warehouse.read(DATAMART)), "customer_id", "left"
    )
    return customers.groupBy(*CHANGE_FLAGS).agg(
        F.sum("orders").alias("orders"),
        count("*").alias("customers"),
        count_if(isnull("datamart_rows")).alias("new_customers"),
    )


def late_order_restatements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the closed months that the next refresh will restate because of late-arriving orders."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    watermark = get_watermark(warehouse)
    closed_months = Star.of(warehouse).where(
        col("order_created_date") < date_literal(watermark.replace(day=1))
    )
    is_late = col("load_dttm") > midnight_literal(watermark)
    monthly = (
        closed_months.orders()
        .groupBy("order_month")
        .agg(
            count_if(is_late).alias("late_orders"),
            count_distinct(when(is_late, col("customer_id"))).alias("late_customers"),
            total(when(is_late, col("product_price"))).alias("late_money"),
            total(when(~is_late, col("product_price"))).alias("earlier_money"),
            F.max(when(is_late, datediff("load_dttm", "order_created_date"))).alias(
                "max_delay_days"
            ),
        )
    )
    return with_report_period(monthly.where("late_orders > 0"))


def _first_visible_date() -> Column:
    """Return the first date whose midnight (00:00) is at or after the row's load timestamp."""
    return date_add(to_date(expr("load_dttm - INTERVAL 1 MICROSECOND")), 1)


def _collect_load_dates(load_dates: DataFrame) -> Column:
    """Return the distinct load dates as a sorted array, which stays small with at most one entry per day."""
    return load_dates.agg(sort_array(collect_set("load_dttm"))).scalar()


def _count_load_dates_before(date_col: str) -> Column:
    """Count the dates in the ``logged`` array that are earlier than ``date_col``."""
    return size(F.filter("logged", lambda load_date: load_date < col(date_col)))


def load_volume_by_interval(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows of each star table that were last loaded between consecutive load dates."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    dfs = (
        warehouse.read(table).select(lit(table.name).alias("table_name"), "load_dttm")
        for table in STAR_TABLES
    )
    loads = reduce(DataFrame.union, dfs).groupBy("table_name", "load_dttm").count()
    # Pre-aggregate so that the load log lookup runs per day instead of per row.
    daily = loads.groupBy("table_name", _first_visible_date().alias("day")).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("loads"),
        F.max("load_dttm").alias("last_load"),
    )
    lower_bound = coalesce(
        get("logged", _count_load_dates_before("day") - 1),
        date_literal(INITIAL_WATERMARK),
    )
    daily = daily.withColumn(
        "logged", _collect_load_dates(warehouse.read(LOAD_DATES))
    ).withColumn("after_date", lower_bound)
    return daily.groupBy("table_name", "after_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("loads").alias("loads"),
        F.max("last_load").alias("last_load"),
    )


def _map_days_to_next_load_date(load_dates: DataFrame) -> DataFrame:
    """Map each ``day`` in the load log's date range to the first ``load_date`` on or after it."""
    sorted_dates = load_dates.agg(sort_array(collect_set("load_dttm")).alias("logged"))
    indexed_dates = sorted_dates.select(
        "logged", posexplode("logged").alias("place", "load_date")
    )
    first_day = coalesce(date_add(get("logged", col("place") - 1), 1), "load_date")
    return indexed_dates.select(
        explode(sequence(first_day, "load_date")).alias("day"), "load_date"
    )


def totals_as_of_load_dates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each month's cumulative order count, customer count and revenue as of each load date.

    Each order is counted once, on the load date it becomes visible, and each customer on their first
    such date for the order month. Only these increments are carried forward to later load dates.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    load_dates = warehouse.read(LOAD_DATES)
    star = Star.of(warehouse).dated()
    sales = star.sales().withColumn(
        "day",
        greatest(_first_visible_date(), load_dates.agg(F.min("load_dttm")).scalar()),
    )
    # Safe to broadcast: the lookup has one row per calendar day, regardless of warehouse size.
    grouped = sales.join(
        broadcast(_map_days_to_next_load_date(load_dates)), "day"
    ).groupBy("order_month", "customer_id", "load_date")

    customer_totals = star.with_customers(
        grouped.agg(count("*").alias("orders"), total().alias("money"))
    )
    is_first = col("load_date") == F.min("load_date").over(
        Window.partitionBy("order_month", "customer_id")
    )
    increments = customer_totals.withColumn("is_first", is_first).groupBy(
        "order_month", col("load_date").alias("added_on")
    )
    increments = increments.agg(
        F.sum("orders").alias("orders"),
        count_if("is_first").alias("buyers"),
        total("money").alias("money"),
    )

    month_window = Window.partitionBy("order_month").orderBy("added_on")
    running_totals = increments.withColumns(
        {
            "count_order": F.sum("orders").over(month_window),
            "customers": F.sum("buyers").over(month_window),
            "customer_money": money_or_zero(F.sum("money").over(month_window)),
            "next_added_on": lead("added_on").over(month_window),
        }
    ).withColumn("logged", _collect_load_dates(load_dates))
    effective_dates = F.filter(
        "logged",
        lambda day: (day >= col("added_on"))
        & coalesce(day < col("next_added_on"), lit(True)),
    )
    return running_totals.withColumn("load_date", explode(effective_dates)).select(
        "load_date",
        to_period("order_month").alias("report_period"),
        "count_order",
        "customers",
        "customer_money",
        when(col("load_date") == col("added_on"), col("orders"))
        .otherwise(0)
        .alias("added_orders"),
    )
