"""Order completion time prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log1p, zeroifnull

from starloom.functions.calendar import date_literal
from starloom.functions.text import category
from starloom.models import DEFAULT_CUTOFF
from starloom.operators.joins import lookup_join
from starloom.plans.star import read_star
from starloom.session import checkpoint

# Durations above this limit or below zero are data entry errors and are excluded from training.
MAX_PLAUSIBLE_DAYS = 365
# Smoothing pseudo-count: shrinks each effect as if this many average orders had also been observed.
PRIOR_ORDERS = 2
# Log durations are summed as fixed-point integers so that the model is independent of row order.
_SCALE = 1_000_000


def _log_duration_effect(expected: Column) -> Column:
    """Return an aggregate expression for the smoothed mean residual against the expected log duration."""
    residual_sum = F.sum(col("log_days") - col("orders") * expected)
    return F.round(residual_sum / (F.sum("orders") + PRIOR_ORDERS)).cast("bigint")


def predict_completion_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict days to completion for orders created on or after the cutoff, including open orders.

    Duration is modelled as a platform baseline multiplied by a category factor and a craftsman
    factor. Unseen categories and craftsmen get a factor of 1. The factors are kept in DataFrames,
    so the model stays distributed as the number of craftsmen grows.
    """
    star = read_star(spark, input_dir, output_dir)
    before_cutoff = col("order_created_date") < date_literal(cutoff)
    training_orders = (
        star.where(before_cutoff)
        .orders()
        .where(col("diff_order_date").between(0, MAX_PLAUSIBLE_DAYS))
    )
    log_days = F.round(log1p("diff_order_date") * _SCALE).cast("bigint")
    group_stats = training_orders.groupBy(category(), "craftsman_id")
    group_stats = checkpoint(
        group_stats.agg(count("*").alias("orders"), F.sum(log_days).alias("log_days"))
    )

    baseline = lit(
        group_stats.selectExpr("sum(log_days) DIV sum(orders)").first()[0] or 0
    )
    category_effects = group_stats.groupBy("product_type").agg(
        _log_duration_effect(baseline).alias("category_effect")
    )
    craftsman_effects = lookup_join(
        group_stats, category_effects, "product_type"
    ).groupBy("craftsman_id")
    craftsman_effects = craftsman_effects.agg(
        _log_duration_effect(baseline + col("category_effect")).alias(
            "craftsman_effect"
        )
    )

    orders = (
        star.where(~before_cutoff)
        .orders()
        .select("order_id", "diff_order_date", "craftsman_id", category())
    )
    orders = lookup_join(
        lookup_join(orders, category_effects, "product_type", "left"),
        craftsman_effects,
        "craftsman_id",
        "left",
    )
    log_prediction = (
        baseline + zeroifnull("category_effect") + zeroifnull("craftsman_effect")
    )
    return orders.select(
        "order_id",
        col("diff_order_date").alias("actual_days"),
        greatest(expm1(log_prediction / _SCALE), lit(0.0)).alias("predicted_days"),
    )
