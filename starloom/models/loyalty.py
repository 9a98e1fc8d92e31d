"""Repeat order prediction."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expm1,
    log1p,
    struct,
    when,
)

from starloom.functions.calendar import date_literal
from starloom.models import DEFAULT_CUTOFF
from starloom.plans.star import read_star
from starloom.session import checkpoint

HORIZON_MONTHS = 3
FEATURES = ("orders", "last_quarter", "last_year", "idle_days", "tenure_days")


def _features_as_of(as_of: Column) -> Column:
    """Aggregate a customer's ``FEATURES`` before ``as_of`` and the ``ordered_again`` label into a struct."""
    created_date = col("order_created_date")
    age_days = when(created_date < as_of, datediff(as_of, created_date))
    return struct(
        count(age_days).alias("orders"),
        count_if(age_days <= 91).alias("last_quarter"),
        count_if(age_days <= 365).alias("last_year"),
        F.min(age_days).alias("idle_days"),
        F.max(age_days).alias("tenure_days"),
        bool_or(
            (created_date >= as_of) & (created_date < add_months(as_of, HORIZON_MONTHS))
        ).alias("ordered_again"),
    )


def _with_features(customers: DataFrame, snapshot_column: str) -> DataFrame:
    with_orders = customers.select("customer_id", f"{snapshot_column}.*").where(
        "orders > 0"
    )
    log_features = {f"log_{name}": log1p(name) for name in FEATURES}
    return VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(with_orders.withColumns(log_features))


def predict_repeat_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate each customer's probability of ordering in the quarter that begins at the cutoff.

    A logistic regression is trained on the preceding quarter, whose labels are known at the cutoff.
    The returned ``ordered_again`` column is for evaluation only and does not affect the prediction.
    """
    as_of = date_literal(cutoff)
    snapshots = _features_as_of(add_months(as_of, -HORIZON_MONTHS)).alias(
        "past"
    ), _features_as_of(as_of).alias("present")
    customers = checkpoint(
        read_star(spark, input_dir, output_dir).dated().per_customer(*snapshots)
    )
    training_df = _with_features(customers, "past").withColumn(
        "label", col("ordered_again").cast("double")
    )
    scoring_df = _with_features(customers, "present")

    if training_df.agg(F.min("label") < F.max("label")).first()[0]:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="chance"
        )
        predictions = regression.fit(training_df).transform(scoring_df)
    else:
        # Training needs both classes, so fall back to a Poisson estimate from the last year's order rate.
        predictions = scoring_df.withColumn(
            "chance", -expm1(-col("last_year") * HORIZON_MONTHS / 12)
        )
    probability = F.round("chance", 9).alias("probability")
    return predictions.select(
        "customer_id",
        col("orders").alias("earlier_orders"),
        "ordered_again",
        probability,
    )
