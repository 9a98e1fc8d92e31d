"""Build the customer report, for every month or for each customer's latest month.

Orders of hot-key customers are always partially aggregated before the shuffle. The data shuffled per
customer is therefore bounded by the date range and the number of categories, regardless of order count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    percentile,
    struct,
    when,
)

from starloom.functions.calendar import with_report_period
from starloom.functions.money import MONEY, commission, mean_price
from starloom.functions.status import (
    ORDER_STAGES,
    STATUS_COUNT_COLUMNS,
    count_not_done,
    count_status,
)
from starloom.operators.joins import lookup_join, split_hot_keys
from starloom.session import ZSTD_WRITE_OPTIONS, is_broadcastable, measured
from starloom.sources.tables import DRAFT_REPORT_COLUMNS

# Order metrics that can be summed across groups, mapped to their data types.
ADDITIVE_METRICS = {"customer_money": MONEY} | dict.fromkeys(
    ("count_order", "priced_orders", *STATUS_COUNT_COLUMNS), "bigint"
)


def materialize_sales(sales: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Materialize only the columns that reports need, so that their aggregations share one scan of the star."""
    required_columns = (
        "customer_id",
        "craftsman_id",
        "order_month",
        "product_type",
        "product_price",
        "order_status",
    )
    return measured(
        sales.select(*required_columns, "diff_order_date", *extra_columns),
        **ZSTD_WRITE_OPTIONS,
    )


def additive_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``ADDITIVE_METRICS``."""
    return [
        F.sum("product_price").alias("customer_money"),
        count("*").alias("count_order"),
        count("product_price").alias("priced_orders"),
        *(count_status(status) for status in ORDER_STAGES),
        count_not_done(),
    ]


def with_money_metrics(totals: DataFrame) -> DataFrame:
    money = col("customer_money")
    metrics = {
        "platform_money": commission(money),
        "avg_price_order": mean_price(money, "priced_orders"),
    }
    return totals.withColumns(metrics)


def median_days(count_column: str | None = None) -> Column:
    """Return an aggregate expression for the exact median days to completion.

    Rows are weighted by ``count_column`` if given. Spark keeps one counter per distinct number of days.
    """
    median = percentile(
        "diff_order_date", 0.5, col(count_column) if count_column else 1
    )
    return median.cast("decimal(10,1)").alias("median_time_order_completed")


def _frequency_sort_key(value_column: str, count_column: str) -> Column:
    return when(isnotnull(value_column), struct(-col(count_column), value_column))


def most_frequent(value_column: str, count_column: str = "count") -> Column:
    """Return an aggregate expression for the non-null value with the highest count; ties go to the smallest."""
    return F.min(_frequency_sort_key(value_column, count_column))[value_column]


def preaggregate_monthly(sales: DataFrame, id_column: str) -> DataFrame:
    """Aggregate ``ADDITIVE_METRICS`` by customer or craftsman, month, category and days to completion."""
    return sales.groupBy(
        id_column, "order_month", "product_type", "diff_order_date"
    ).agg(*additive_aggregates())


def compute_monthly_metrics(partial_aggs: DataFrame, id_column: str) -> DataFrame:
    """Compute monthly totals, money metrics, median and top category. An input group may span several rows."""
    return _aggregate_partitioned_metrics(
        partial_aggs.repartition(id_column), id_column
    )


def _aggregate_partitioned_metrics(
    partial_aggs: DataFrame, id_column: str
) -> DataFrame:
    group_keys = [id_column, "order_month"]
    category_order_count = F.sum("count_order").over(
        Window.partitionBy(*group_keys, "product_type")
    )
    median = percentile("diff_order_date", 0.5, col("count_order")).over(
        Window.partitionBy(*group_keys)
    )
    # Both windows, the aggregation and a downstream join on ``id_column`` share one shuffle and one sort.
    windowed = partial_aggs.withColumn("type_orders", category_order_count).withColumn(
        "median", median
    )
    monthly_metrics = windowed.groupBy(*group_keys).agg(
        *(
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in ADDITIVE_METRICS.items()
        ),
        F.max("median").cast("decimal(10,1)").alias("median_time_order_completed"),
        most_frequent("product_type", "type_orders").alias("top_product_category"),
    )
    return with_money_metrics(monthly_metrics)


def count_orders_by_customer_craftsman(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id", "craftsman_id").count()


def get_top_craftsmen(order_counts: DataFrame) -> DataFrame:
    return order_counts.groupBy("customer_id").agg(
        most_frequent("craftsman_id").alias("top_craftsman_id")
    )


def _aggregate_customer_months(sales: DataFrame) -> DataFrame:
    """Compute monthly metrics per customer.

    Pre-aggregation barely reduces the row count for most customers, so on large inputs their narrower
    order rows are shuffled instead, just once. Only hot keys are pre-aggregated before the shuffle.
    """
    if is_broadcastable(sales):
        return compute_monthly_metrics(
            preaggregate_monthly(sales, "customer_id"), "customer_id"
        )
    hot_key_sales, other_sales = split_hot_keys(sales, ["customer_id"])
    monthly_metrics = _aggregate_partitioned_metrics(
        preaggregate_monthly(other_sales.repartition("customer_id"), "customer_id"),
        "customer_id",
    )
    return monthly_metrics.union(
        compute_monthly_metrics(
            preaggregate_monthly(hot_key_sales, "customer_id"), "customer_id"
        )
    )


def build_monthly_report(
    sales: DataFrame, customers: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build one report row per customer and month.

    The top category is computed per month. The top craftsman is computed over all months of ``history``,
    which is needed only when ``sales`` covers a subset of the months.
    """
    monthly_metrics = _aggregate_customer_months(sales)
    top_craftsmen = get_top_craftsmen(
        count_orders_by_customer_craftsman(sales if history is None else history)
    )
    report = monthly_metrics.join(
        top_craftsmen.join(customers, "customer_id"), "customer_id"
    )
    return with_report_period(report).select(*DRAFT_REPORT_COLUMNS)


def _build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Return each customer's latest order month, top product category and top craftsman."""
    order_counts = sales.groupingSets(
        [["customer_id", "product_type"], ["customer_id", "craftsman_id"]],
        "customer_id",
        "product_type",
        "craftsman_id",
    ).agg(count("*").alias("count"), F.max("order_month").alias("order_month"))
    return order_counts.groupBy(col("customer_id").alias("profile_id")).agg(
        F.max("order_month").alias("latest_month"),
        most_frequent("product_type").alias("top_product_category"),
        most_frequent("craftsman_id").alias("top_craftsman_id"),
    )


def _get_latest_month_orders(sales: DataFrame) -> DataFrame:
    """Return each customer's latest-month orders with their all-time top category and craftsman.

    The windows need no shuffle if ``sales`` is already partitioned by customer.
    """
    customer_window = Window.partitionBy("customer_id")
    for output_column, value_column in {
        "top_product_category": "product_type",
        "top_craftsman_id": "craftsman_id",
    }.items():
        sales = sales.withColumn(
            "count", count("*").over(Window.partitionBy("customer_id", value_column))
        )
        sales = sales.withColumn(
            output_column,
            F.min(_frequency_sort_key(value_column, "count")).over(customer_window)[
                value_column
            ],
        )
    sales = sales.withColumn("latest_month", F.max("order_month").over(customer_window))
    return sales.where("order_month <=> latest_month")


def _compute_latest_month_metrics(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(
        "customer_id", "order_month", "top_product_category", "top_craftsman_id"
    )
    return with_money_metrics(grouped.agg(*additive_aggregates(), median_days()))


def build_latest_month_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one report row per customer for their latest month, with their all-time top category and craftsman.

    Undated orders are grouped into a null month that sorts before all others.
    """
    is_latest_month = expr("customer_id = profile_id AND order_month <=> latest_month")
    if is_broadcastable(sales):
        metrics = _compute_latest_month_metrics(
            lookup_join(sales, _build_customer_profiles(sales), is_latest_month)
        )
    else:
        hot_key_sales, other_sales = split_hot_keys(sales, ["customer_id"])
        metrics = _compute_latest_month_metrics(
            hot_key_sales.join(
                broadcast(_build_customer_profiles(hot_key_sales)), is_latest_month
            )
        )
        metrics = metrics.union(
            _compute_latest_month_metrics(
                _get_latest_month_orders(other_sales.repartition("customer_id"))
            )
        )
    return with_report_period(metrics.join(customers, "customer_id")).select(
        *DRAFT_REPORT_COLUMNS
    )
