"""Customer preference, value and retention reports.

Windows partitioned by customer run over monthly or per-category aggregates, never over raw orders.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    posexplode,
    rank,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from starloom.functions.calendar import to_period
from starloom.functions.money import money_or_zero, total
from starloom.functions.status import DONE
from starloom.operators.ranking import compute_running_totals, top_per_group
from starloom.plans.star import Star, read_star
from starloom.session import checkpoint

# Cumulative revenue thresholds (percent) for ABC analysis. A customer gets the first class whose
# threshold exceeds the combined revenue share of all higher-ranked customers.
REVENUE_CLASSES = {"A": 80, "B": 95}
DEFAULT_REVENUE_CLASS = "C"

NUM_RFM_SCORES = 5


def customer_category_ranks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each customer's categories by order count, showing ties that a single top category would hide."""
    star = read_star(spark, input_dir, output_dir)
    counts = star.per_customer(count("*").alias("count_product"), by=("product_type",))
    customer_window = Window.partitionBy("customer_id")
    return counts.where(isnotnull("product_type")).withColumns(
        {
            "category_rank": rank().over(
                customer_window.orderBy(desc("count_product"))
            ),
            "is_top": row_number().over(
                customer_window.orderBy(desc("count_product"), "product_type")
            )
            == 1,
        }
    )


def customer_top_craftsmen(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, top: int = 3
) -> DataFrame:
    """List each customer's top craftsmen by order count, with spend and share of the customer's orders."""
    star = read_star(spark, input_dir, output_dir)
    group_cols = ["customer_id", "craftsman_id"]
    totals = star.sales().groupingSets([group_cols, ["customer_id"]], *group_cols)
    totals = totals.agg(
        count("*").alias("count_order"), F.sum("product_price").alias("money")
    )
    # The customer's subtotal row sorts before their craftsman rows, so keep one extra row per group.
    ranked = top_per_group(
        totals, ["customer_id"], [desc("count_order"), "craftsman_id"], keep=top + 1
    )
    total_orders = F.max("count_order").over(Window.partitionBy("customer_id"))
    ranked = ranked.withColumns(
        {
            "position": col("position") - 1,
            "order_share": col("count_order") / total_orders,
        }
    )
    enriched = ranked.join(star.customers, "customer_id").join(
        star.craftsmen, "craftsman_id"
    )
    return enriched.select(
        "customer_id",
        "position",
        "craftsman_id",
        "craftsman_name",
        "count_order",
        "money",
        "order_share",
    )


def customer_revenue_classes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank customers by spend on completed orders and assign ABC classes by cumulative revenue."""
    completed = read_star(spark, input_dir, output_dir).where(
        col("order_status") == DONE
    )
    revenue = completed.per_customer(total().alias("customer_money")).where(
        "customer_money > 0"
    )
    ranking = compute_running_totals(
        revenue,
        [desc("customer_money"), "customer_id"],
        position=lit(1),
        running_money=col("customer_money"),
    )
    grand_total = lit(Decimal(ranking.grand_totals["running_money"]))
    running_total = col("running_money").cast("decimal(35,2)")
    prior_total = running_total - col("customer_money")
    class_exprs = [
        when(prior_total * 100 < grand_total * percent, name)
        for name, percent in REVENUE_CLASSES.items()
    ]
    return ranking.rows.withColumns(
        {
            "running_money": running_total,
            "running_share": try_divide(
                running_total.cast("double"), grand_total.cast("double")
            ),
            "revenue_class": coalesce(*class_exprs, lit(DEFAULT_REVENUE_CLASS)),
        }
    )


def _aggregate_customer_months(star: Star) -> DataFrame:
    agg_exprs = count("*").alias("count_order"), total().alias("customer_money")
    return star.dated().per_customer(*agg_exprs, by=("order_month",))


def customer_spend_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's monthly spend trend from first to last order, zero-filling inactive months."""
    monthly = _aggregate_customer_months(read_star(spark, input_dir, output_dir))
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    idle_months = (
        months_between(lead("order_month").over(customer_window), "order_month").cast(
            "int"
        )
        - 1
    )
    monthly = monthly.withColumn("idle_months", coalesce(idle_months, lit(0)))

    is_active = col("step") == 0
    gap_filled = monthly.withColumn(
        "step", explode(sequence(lit(0), "idle_months"))
    ).select(
        "customer_id",
        add_months("order_month", col("step")).alias("order_month"),
        when(is_active, col("count_order")).otherwise(0).alias("count_order"),
        money_or_zero(when(is_active, col("customer_money"))).alias("customer_money"),
    )
    spend = col("customer_money")
    return gap_filled.select(
        "customer_id",
        to_period("order_month").alias("report_period"),
        "count_order",
        spend,
        (spend - lag(spend).over(customer_window)).alias("money_change"),
        F.sum(spend).over(customer_window.rowsBetween(-2, 0)).alias("money_3_months"),
        F.sum(spend)
        .over(customer_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("money_to_date"),
    )


def customer_cohort_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first order month."""
    monthly = _aggregate_customer_months(read_star(spark, input_dir, output_dir))
    monthly = monthly.withColumn(
        "cohort", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity = monthly.groupBy("cohort", "order_month").agg(
        count("*").alias("active_customers"),
        total("customer_money").alias("customer_money"),
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        to_period("cohort").alias("cohort"),
        months_between("order_month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "customer_money",
    )


def compute_customer_totals(star: Star) -> DataFrame:
    """Return each customer's latest order date, order count and total spend, excluding undated orders."""
    return star.dated().per_customer(
        F.max("order_created_date").alias("last_order"),
        count("*").alias("count_order"),
        total().alias("customer_money"),
    )


def _compute_score_thresholds(
    customers: DataFrame, values: Column, num_measures: int
) -> list[tuple[int, int, Decimal]]:
    """Return (measure index, score, minimum value) rows, at most ``NUM_RFM_SCORES`` per measure."""
    counts = (
        customers.select(posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranking = compute_running_totals(counts, ["measure", "value"], through=col("count"))
    num_customers = max(ranking.grand_totals["through"] // num_measures, 1)
    score = expr(
        f"1 + {NUM_RFM_SCORES} * (through - count - measure * {num_customers}L) DIV {num_customers}L"
    )
    return ranking.rows.groupBy("measure", score).agg(F.min("value")).collect()


def customer_rfm_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value using exact quintiles.

    A score depends on how many customers have a smaller value, so ties get the same score.
    """
    customers = checkpoint(
        compute_customer_totals(read_star(spark, input_dir, output_dir))
    )
    measures = {
        "recency_score": unix_date("last_order"),
        "frequency_score": col("count_order"),
        "money_score": col("customer_money"),
    }
    thresholds = _compute_score_thresholds(
        customers, array(*measures.values()), len(measures)
    )
    for index, (name, value) in enumerate(measures.items()):
        scores = [
            when(value >= lit(cutoff), score)
            for measure, score, cutoff in thresholds
            if measure == index
        ]
        customers = customers.withColumn(name, array_max(array(lit(1), *scores)))
    return customers
