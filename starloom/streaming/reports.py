"""Incrementally update monthly customer metrics from a stream of fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, isnotnull

from starloom.functions.calendar import with_report_period
from starloom.operators.joins import semi_join
from starloom.operators.pruning import build_range_filter
from starloom.plans.reports import (
    ADDITIVE_METRICS,
    count_orders_by_customer_craftsman,
    get_top_craftsmen,
    materialize_sales,
    preaggregate_monthly,
    compute_monthly_metrics,
)
from starloom.plans.star import Star
from starloom.sources.tables import DRAFT_REPORT_COLUMNS, F_ORDER, Table
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import FILES_PER_BATCH, commit_batches

_REPORT_KEY = ("customer_id", "report_period")
_METRIC_COLUMNS = (
    "count_order",
    "count_order_done",
    "count_order_not_done",
    "customer_money",
    "platform_money",
    "median_time_order_completed",
    "top_product_category",
    "top_craftsman_id",
)
LIVE_REPORT = Table(
    "live_report",
    {name: DRAFT_REPORT_COLUMNS[name] for name in (*_REPORT_KEY, *_METRIC_COLUMNS)},
    key=_REPORT_KEY,
    cluster="customer_id",
)

# A median or mode cannot be updated from its previous value, so the stream keeps the underlying counts as state.
PARTIAL_AGGREGATES = Table(
    "live_report_cells",
    {
        "customer_id": "bigint",
        "order_month": "date",
        "product_type": "string",
        "diff_order_date": "int",
        **ADDITIVE_METRICS,
    },
    month="date_format(order_month, 'yyyy-MM')",
    cluster="customer_id",
    sums=tuple(ADDITIVE_METRICS),
)
CRAFTSMAN_ORDER_COUNTS = Table(
    "live_report_tallies",
    {"customer_id": "bigint", "craftsman_id": "bigint", "count": "bigint"},
    cluster="customer_id",
    sums=("count",),
)


def _get_cumulative_top_craftsmen(
    batch_counts: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Return the top craftsman across all batches for each customer in the current batch."""
    grouped = batch_counts.union(
        semi_join(previous_counts, batch_counts, ["customer_id"])
    ).groupBy("customer_id", "craftsman_id")
    return get_top_craftsmen(grouped.agg(F.sum("count").alias("count")))


def _update_report(tx: Transaction, batch: DataFrame) -> None:
    """Update the state tables and the live report from a micro-batch.

    All state is clustered by customer, so reads are pruned to the ID ranges covering the batch's customers.
    """
    star = Star.of(tx, batch)
    sales = materialize_sales(star.sales())
    range_filter = build_range_filter(sales, "customer_id")
    previous_partials = tx.read_or_empty(
        PARTIAL_AGGREGATES, tx.months_touched(PARTIAL_AGGREGATES, sales)
    ).where(range_filter)
    previous_counts = tx.read_or_empty(CRAFTSMAN_ORDER_COUNTS).where(range_filter)
    tx.append(PARTIAL_AGGREGATES, preaggregate_monthly(sales, "customer_id"))
    tx.append(CRAFTSMAN_ORDER_COUNTS, count_orders_by_customer_craftsman(sales))
    batch_partials = tx.written(PARTIAL_AGGREGATES)
    batch_counts = tx.written(CRAFTSMAN_ORDER_COUNTS)

    all_partials = batch_partials.union(
        semi_join(previous_partials, batch_partials, ["customer_id", "order_month"])
    )
    recomputed = with_report_period(
        compute_monthly_metrics(all_partials, "customer_id")
    )
    existing = semi_join(
        tx.read_or_empty(LIVE_REPORT).where(range_filter), batch_counts, ["customer_id"]
    )
    other_months = existing.join(
        with_report_period(batch_partials), list(_REPORT_KEY), "left_anti"
    ).withColumnRenamed("top_craftsman_id", "shown_id")
    all_months = recomputed.unionByName(other_months, allowMissingColumns=True)
    reports = all_months.join(
        star.with_customers(
            _get_cumulative_top_craftsmen(batch_counts, previous_counts)
        ),
        "customer_id",
    )
    tx.upsert(LIVE_REPORT, reports.where(~equal_null("top_craftsman_id", "shown_id")))


def stream_monthly_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep monthly customer metrics, including the exact median and top category and craftsman, in sync with the fact table.

    Each batch recomputes only the months in which a customer has new orders. Their other months are
    rewritten only if the top craftsman, which is computed across all months, has changed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    facts = warehouse.inputs.stream(F_ORDER, files_per_batch)
    dated_facts = facts.where(isnotnull("order_created_date")).drop(
        "order_id", "load_dttm"
    )
    commit_batches(
        warehouse, "stream_monthly_report", dated_facts, _update_report, poll_seconds
    )
    return warehouse.read_or_empty(LIVE_REPORT)
