"""Operational dashboards, updated incrementally as fact table files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    to_date,
    when,
)

from starloom.functions.money import total
from starloom.functions.status import OPEN_STAGES, stage_rank
from starloom.operators.joins import semi_join
from starloom.plans.star import Star, order_month
from starloom.sources.tables import (
    BY_CREATION_MONTH,
    F_ORDER,
    DIMENSION_ID_COLUMNS,
    ORDER_KEY,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import FILES_PER_BATCH, commit_batches

# A fact row is late if it is loaded more than this many days after completion (or creation, if not completed).
LATE_AFTER_DAYS = 30

# Maps each count column of the status board to its stage rank.
_STAGE_COUNTS = {
    "orders_created": 1,
    "orders_in_progress": 2,
    "orders_delivery": 3,
    "orders_done": 4,
    "orders_other": 0,
}
_BOARD_METRICS = {**dict.fromkeys(_STAGE_COUNTS, "bigint"), "oldest_open": "date"}
_CRAFTSMAN_MONTH_KEY = ("craftsman_id", "order_month")

ORDER_STAGES = Table(
    "status_board_orders",
    {
        **DIMENSION_ID_COLUMNS,
        "order_created_date": "date",
        "order_month": "date",
        "stage": "int",
    },
    month=BY_CREATION_MONTH,
)
MONTHLY_BOARD = Table(
    "status_board_months",
    {"craftsman_id": "bigint", "order_month": "date", **_BOARD_METRICS},
    key=_CRAFTSMAN_MONTH_KEY,
)
STATUS_BOARD = Table(
    "status_board", {"craftsman_id": "bigint", **_BOARD_METRICS}, key=("craftsman_id",)
)

_DAILY_SUMS = {
    "fact_rows": "bigint",
    "late_rows": "bigint",
    "orphan_rows": "bigint",
    "money": "decimal(25,2)",
}
DAILY_LOADS = Table(
    "daily_loads", {"load_date": "date", **_DAILY_SUMS, "oldest_order": "date"}
)


def _get_max_stage_per_order(df: DataFrame) -> DataFrame:
    return df.groupBy(*ORDER_KEY).agg(order_month(), F.max("stage").alias("stage"))


def _update_board(tx: Transaction, batch: DataFrame) -> None:
    existing_stages = tx.read_or_empty(
        ORDER_STAGES, tx.months_touched(ORDER_STAGES, batch)
    )
    tx.append(ORDER_STAGES, _get_max_stage_per_order(batch))
    new_stages = tx.written(ORDER_STAGES)
    orders = _get_max_stage_per_order(
        new_stages.unionByName(
            semi_join(existing_stages, new_stages, _CRAFTSMAN_MONTH_KEY)
        )
    )

    stage = col("stage")
    counts = (
        count_if(stage == rank).alias(name) for name, rank in _STAGE_COUNTS.items()
    )
    oldest_open = F.min(
        when(stage.between(1, len(OPEN_STAGES)), col("order_created_date"))
    )
    tx.upsert(
        MONTHLY_BOARD,
        orders.groupBy(*_CRAFTSMAN_MONTH_KEY).agg(
            *counts, oldest_open.alias("oldest_open")
        ),
    )

    monthly_metrics = semi_join(
        tx.read(MONTHLY_BOARD), tx.written(MONTHLY_BOARD), ["craftsman_id"]
    )
    sums = (F.sum(name).alias(name) for name in _STAGE_COUNTS)
    tx.upsert(
        STATUS_BOARD,
        monthly_metrics.groupBy("craftsman_id").agg(
            *sums, F.min("oldest_open").alias("oldest_open")
        ),
    )


def stream_order_status_board(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each craftsman's order counts by stage and the creation date of their oldest open order.

    An order's stage is the highest among its rows, regardless of arrival order. Each batch recomputes
    only the affected craftsman-month aggregates, and the board rolls the months up per craftsman.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    facts = warehouse.inputs.stream(F_ORDER, files_per_batch)
    stages = facts.where(isnotnull("order_created_date")).select(
        *ORDER_KEY, stage_rank().alias("stage")
    )
    commit_batches(
        warehouse, "stream_order_status_board", stages, _update_board, poll_seconds
    )
    return warehouse.read_or_empty(STATUS_BOARD)


def _update_daily_loads(tx: Transaction, batch: DataFrame) -> None:
    """Add the batch to the daily load metrics. The table has only one row per day, so it is fully overwritten."""
    delay_days = datediff(
        "load_dttm", coalesce("order_completion_date", "order_created_date")
    )
    facts_by_load_date = (
        Star.of(tx, batch)
        .checked_facts()
        .groupBy(to_date("load_dttm").alias("load_date"))
    )
    batch_metrics = facts_by_load_date.agg(
        count("*").alias("fact_rows"),
        count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
        count_if("is_orphan").alias("orphan_rows"),
        total(when(~col("is_orphan"), col("product_price"))).alias("money"),
        F.min("order_created_date").alias("oldest_order"),
    )
    metrics_by_load_date = batch_metrics.unionByName(
        tx.read_or_empty(DAILY_LOADS)
    ).groupBy("load_date")
    sums = (F.sum(name).alias(name) for name in _DAILY_SUMS)
    tx.replace(
        DAILY_LOADS,
        metrics_by_load_date.agg(*sums, F.min("oldest_order").alias("oldest_order")),
    )


def stream_load_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count total, late and orphan fact rows per load date, and sum the product prices of non-orphan rows."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    facts = warehouse.inputs.stream(F_ORDER, files_per_batch).drop(
        "order_id", "order_status"
    )
    commit_batches(
        warehouse, "stream_load_monitor", facts, _update_daily_loads, poll_seconds
    )
    return warehouse.read_or_empty(DAILY_LOADS)
