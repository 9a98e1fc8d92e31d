"""Build a monthly report by replaying the warehouse's load history as incremental refreshes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starloom.functions.calendar import with_report_period
from starloom.plans.reports import materialize_sales, median_days, most_frequent
from starloom.plans.star import Star
from starloom.session import measured, scratch
from starloom.sources.readers import create_empty_df
from starloom.sources.tables import BY_REPORT_PERIOD, Table
from starloom.sources.warehouse import Warehouse

REPLAYED_REPORT = Table(
    "replayed_report",
    {
        "customer_id": "bigint",
        "report_period": "string",
        "count_order": "bigint",
        "customer_money": "decimal(25,2)",
        "median_time_order_completed": "decimal(10,1)",
        "top_craftsman_id": "bigint",
        "last_round": "int",
    },
    key=("customer_id", "report_period"),
    month=BY_REPORT_PERIOD,
)
REPLAY_WATERMARK = Table(
    "replay_watermark", {"last_load": "timestamp_ntz", "orders": "bigint"}
)


def _recompute_reports(
    order_totals: DataFrame, craftsman_counts: DataFrame, year: int
) -> DataFrame:
    """Recompute all monthly reports, as of the end of ``year``, for customers with an order loaded that year."""
    is_loaded = col("load_year") <= year
    max_load_year = F.max("load_year").alias("load_year")
    pair_counts = (
        craftsman_counts.where(is_loaded)
        .groupBy("customer_id", "craftsman_id")
        .agg(F.sum("count").alias("count"), max_load_year)
    )
    customers = pair_counts.groupBy("customer_id").agg(
        most_frequent("craftsman_id").alias("top_craftsman_id"), max_load_year
    )
    changed_customers = customers.where(col("load_year") == year).withColumnRenamed(
        "load_year", "last_round"
    )
    by_month = (
        order_totals.where(is_loaded)
        .join(changed_customers, "customer_id")
        .groupBy(*changed_customers.columns, "order_month")
    )
    return with_report_period(
        by_month.agg(
            F.sum("orders").alias("count_order"),
            F.sum("money").alias("customer_money"),
            median_days("orders"),
        )
    )


def _read_replay_watermark(warehouse: Warehouse) -> tuple[Column, int]:
    """Return the latest load time covered by the stored report and the number of orders loaded up to then."""
    watermark = warehouse.read_or_empty(REPLAY_WATERMARK).selectExpr(
        "string(last_load)", "orders"
    ).first() or (None, 0)
    return lit(watermark[0]).cast("timestamp_ntz"), watermark[1]


def replay_load_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the report with one incremental refresh per load year. The result matches a full rebuild.

    Each refresh commits the report and its watermark atomically. A later call resumes with the years that
    have orders past the watermark, or restarts if the order count up to the watermark has changed.
    ``last_round`` is the last year in which the customer was recomputed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    watermark, replayed_count = _read_replay_watermark(warehouse)
    with scratch(spark):
        # Join the star schema once and pre-aggregate by load year to avoid repeating the join in each refresh.
        load_year = F.year("load_dttm").alias("load_year")
        order_count = count("*").alias("orders")
        orders = materialize_sales(
            Star.of(warehouse).dated().orders(), "load_dttm", load_year
        )
        by_duration = orders.groupBy(
            "customer_id", "order_month", "diff_order_date", "load_year"
        )
        order_totals = measured(
            by_duration.agg(order_count, F.sum("product_price").alias("money"))
        )
        craftsman_counts = measured(
            orders.groupBy("customer_id", "craftsman_id", "load_year").count()
        )
        covered_count = count_if(col("load_dttm") <= watermark).alias("covered")
        yearly_stats = measured(
            orders.groupBy("load_year").agg(
                order_count, covered_count, F.max("load_dttm").alias("last_load")
            )
        )

        yearly_counts = sorted(yearly_stats.drop("last_load").collect())
        can_resume = sum(row.covered for row in yearly_counts) == replayed_count
        if not can_resume:
            with warehouse.transaction("restart_replay") as tx:
                for table in (REPLAYED_REPORT, REPLAY_WATERMARK):
                    tx.replace(table, create_empty_df(spark, table))
        for year in (
            row.load_year
            for row in yearly_counts
            if not can_resume or row.covered < row.orders
        ):
            with warehouse.transaction("replay_load_history", year) as tx:
                tx.upsert(
                    REPLAYED_REPORT,
                    _recompute_reports(order_totals, craftsman_counts, year),
                )
                new_watermark = yearly_stats.where(col("load_year") <= year).agg(
                    F.max("last_load"), F.sum("orders")
                )
                tx.replace(
                    REPLAY_WATERMARK, new_watermark.toDF(*REPLAY_WATERMARK.columns)
                )
    return warehouse.read_or_empty(REPLAYED_REPORT)
