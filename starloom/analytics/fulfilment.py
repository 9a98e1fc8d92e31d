"""Order status, backlog and completion time reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    percentile,
    sequence,
    struct,
)

from starloom.functions.calendar import date_literal
from starloom.functions.keys import all_not_null
from starloom.functions.money import money_or_zero, total
from starloom.functions.status import stage_rank
from starloom.functions.text import category
from starloom.plans.star import Star, read_star
from starloom.session import checkpoint
from starloom.sources.tables import D_PRODUCT, F_ORDER, ORDER_KEY
from starloom.sources.warehouse import Warehouse


def current_order_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table's per-status rows, keeping the most advanced stage of each dated order.

    Ties are broken by latest load timestamp, then by highest order ID.
    """
    facts = (
        Warehouse(spark, input_dir, output_dir)
        .read(F_ORDER)
        .where(isnotnull("order_created_date"))
    )
    by_status = facts.groupBy(*ORDER_KEY, "order_status").agg(
        F.max(struct("load_dttm", "order_id", "order_completion_date")).alias("last"),
        count("*").alias("rows"),
    )
    orders = by_status.groupBy(*ORDER_KEY).agg(
        F.max(struct(stage_rank(), "last", "order_status")).alias("current"),
        F.sum("rows").alias("fact_rows"),
        count("order_status").alias("statuses"),
    )
    return orders.select(
        "current.last.order_id",
        *ORDER_KEY,
        "current.last.order_completion_date",
        "current.order_status",
        "fact_rows",
        "statuses",
    )


def open_order_backlog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Compute the count and value of open orders (created but not yet completed) per day and category.

    Each order emits one open event and one close event, so the cost does not grow with how long
    orders stay open. The running totals are computed over at most one row per category and day.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = (
        warehouse.read(F_ORDER)
        .where(isnotnull("order_created_date"))
        .groupBy(*ORDER_KEY)
    )
    intervals = orders.agg(
        greatest("order_created_date", date_literal(first_day)).alias("opens"),
        least(
            F.min("order_completion_date"), date_add(date_literal(last_day), 1)
        ).alias("closes"),
    ).where("opens < closes")
    events = intervals.join(warehouse.read(D_PRODUCT), "product_id").select(
        category(),
        "product_price",
        expr("stack(2, opens, 1, closes, -1) AS (day, sign)"),
    )
    daily_changes = events.groupBy("product_type", "day").agg(
        F.sum("sign").alias("orders"),
        total(expr("IF(sign > 0, product_price, -product_price)")).alias("money"),
    )
    category_window = Window.partitionBy("product_type").orderBy("day")
    backlog = daily_changes.withColumns(
        {
            "open_orders": F.sum("orders").over(category_window),
            "open_money": money_or_zero(F.sum("money").over(category_window)),
            "until": date_sub(lead("day").over(category_window), 1),
        }
    )
    return backlog.where("open_orders > 0").select(
        explode(sequence("day", "until")).alias("backlog_date"),
        "product_type",
        "open_orders",
        "open_money",
    )


def get_orders_with_both_dates(star: Star) -> DataFrame:
    """Return orders with non-null creation and completion dates, regardless of status."""
    return star.where(
        all_not_null(["order_created_date", "order_completion_date"])
    ).orders()


def craftsman_completion_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each craftsman's exact median and p90 days to completion, and the gap to the platform median.

    Craftsman and platform percentiles share one histogram, with a row per craftsman and duration in days.
    """
    orders = get_orders_with_both_dates(read_star(spark, input_dir, output_dir))
    histogram = checkpoint(orders.groupBy("craftsman_id", "diff_order_date").count())
    platform_median = histogram.agg(
        percentile("diff_order_date", 0.5, col("count"))
    ).scalar()
    craftsmen = histogram.groupBy("craftsman_id").agg(
        F.sum("count").alias("completed_orders"),
        percentile("diff_order_date", [0.5, 0.9], col("count")).alias("days"),
    )
    median, p90 = col("days")[0], col("days")[1]
    metrics = {
        "median_days": median,
        "p90_days": p90,
        "days_over_platform": median - platform_median,
    }
    return craftsmen.withColumns(
        {name: value.cast("decimal(10,1)") for name, value in metrics.items()}
    ).drop("days")
