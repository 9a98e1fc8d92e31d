"""Customer segmentation with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, datediff, greatest, lit, log, log1p

from starloom.analytics.customers import compute_customer_totals
from starloom.functions.calendar import date_literal
from starloom.plans.star import read_star
from starloom.session import checkpoint

# K-means has converged when no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on order count, spending and days since their last order.

    Order count and spending are log-transformed so that outliers do not dominate the clusters.
    All three features are standardised.
    """
    totals = compute_customer_totals(read_star(spark, input_dir, output_dir))
    customers = checkpoint(
        totals.withColumn("idle_days", datediff(date_literal(as_of), "last_order"))
    )
    customers = customers.drop("last_order")
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    log_spending = log1p(greatest("customer_money", lit(0)))
    features = customers.withColumn(
        "raw", array_to_vector(array(log("count_order"), log_spending, "idle_days"))
    )
    features = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    # The default solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=segments,
        solver="row",
        seed=1,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=100,
        predictionCol="segment",
    )
    return (
        k_means.fit(features).transform(features).select(*customers.columns, "segment")
    )
