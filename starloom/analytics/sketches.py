"""Approximate metrics from fixed-size sketches, for dashboards where shuffling for exact results is too slow."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from starloom.analytics.fulfilment import get_orders_with_both_dates
from starloom.functions.calendar import to_period
from starloom.functions.keys import all_not_null
from starloom.functions.text import category
from starloom.plans.members import DIMENSIONS, Dimension
from starloom.plans.star import read_star
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import F_ORDER
from starloom.sources.warehouse import Warehouse

# Sketch sizes and their estimation errors.
HLL_BITS = 14  # standard error 0.8%
THETA_BITS = 16  # standard error 0.4%
PERCENTILE_ACCURACY = 2000  # rank error at most 0.05%

# Each task's theta sketch may take a megabyte, so they are merged in two steps rather than all in one task.
_MERGE_FAN_IN = 512


def approx_completion_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of days to completion, per month and over all time."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    orders = get_orders_with_both_dates(read_star(spark, input_dir, output_dir))
    period_stats = orders.rollup("order_month").agg(
        count("*").alias("completed_orders"),
        percentile_approx(
            "diff_order_date", list(quantiles.values()), PERCENTILE_ACCURACY
        ).alias("days"),
    )
    return period_stats.select(
        coalesce(to_period("order_month"), lit("all")).alias("period"),
        "completed_orders",
        *(
            col("days")[index].cast("double").alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def approx_active_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct customers per month and over the trailing twelve months.

    The trailing estimate merges monthly HLL sketches, so each order is read once instead of twelve times.
    """
    orders = read_star(spark, input_dir, output_dir).dated().orders()
    monthly_sketches = orders.groupBy(category(), "order_month").agg(
        count("*").alias("count_order"),
        hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
    )
    month_number = year("order_month") * 12 + month("order_month")
    trailing_year = (
        Window.partitionBy("product_type").orderBy(month_number).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "product_type",
        to_period("order_month").alias("report_period"),
        "count_order",
        hll_sketch_estimate("sketch").alias("customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year)).alias(
            "customers_12_months"
        ),
    )


def approx_dominant_members(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    one_in: int = 200,
) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products that appear in at least ``1 / one_in`` of fact rows.

    A frequent-items sketch returns at most ``one_in + 1`` candidates per dimension, with no false
    negatives. A second scan counts only the candidates, so the fact table is never shuffled.
    """
    facts = Warehouse(spark, input_dir, output_dir).read(F_ORDER)
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    candidates = facts.stat.freqItems(id_columns, 1 / (one_in + 1)).first()
    member_structs = [
        struct(
            lit(dimension.name).alias("dimension"),
            when(col(dimension.id_column).isin(ids), col(dimension.id_column)).alias(
                "member_id"
            ),
        )
        for dimension, ids in zip(DIMENSIONS, candidates)
    ]
    counts = facts.select(inline(array(*member_structs))).groupBy(
        "dimension", "member_id"
    )
    counts = counts.agg(count("*").alias("estimated_orders"))
    counts = counts.withColumn(
        "total_orders", F.sum("estimated_orders").over(Window.partitionBy("dimension"))
    )
    return counts.where(
        isnotnull("member_id")
        & (col("estimated_orders") * one_in >= col("total_orders"))
    )


def _overlap(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    source_keys, warehouse_keys = (
        snapshot.read(table)
        .where(all_not_null(dimension.key))
        .select(xxhash64(*dimension.key).alias(side))
        for table, side in (
            (dimension.source, "source"),
            (dimension.table, "warehouse"),
        )
    )
    keys = source_keys.unionByName(warehouse_keys, allowMissingColumns=True)
    buckets = keys.withColumn("branch", spark_partition_id() % _MERGE_FAN_IN).groupBy(
        "branch"
    )
    sketches = buckets.agg(
        *(theta_sketch_agg(side, THETA_BITS).alias(side) for side in keys.columns)
    )
    sketches = sketches.agg(
        *(theta_union_agg(side, THETA_BITS).alias(side) for side in keys.columns)
    )
    source_count = theta_sketch_estimate("source")
    warehouse_count = theta_sketch_estimate("warehouse")
    shared_count = theta_sketch_estimate(theta_intersection("source", "warehouse"))
    return sketches.select(
        lit(dimension.name).alias("dimension"),
        source_count.alias("source_keys"),
        warehouse_count.alias("warehouse_keys"),
        least(shared_count, source_count, warehouse_count).alias("shared_keys"),
    )


def approx_source_overlap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many source customers, craftsmen and products already exist in the warehouse."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return reduce(
        DataFrame.union, (_overlap(warehouse, dimension) for dimension in DIMENSIONS)
    )
