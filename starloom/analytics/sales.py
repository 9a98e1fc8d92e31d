"""Platform sales and commission reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    isnull,
    lit,
    trunc,
)

from starloom.functions.calendar import to_period, with_report_period
from starloom.functions.keys import all_not_null
from starloom.functions.money import commission, total
from starloom.functions.status import DONE, count_not_done, count_status
from starloom.functions.text import category
from starloom.operators.ranking import top_per_group
from starloom.plans.star import order_month, read_star
from starloom.session import measured


def commission_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up revenue, commission and status counts by month, year and overall, with and without category."""
    star = read_star(spark, input_dir, output_dir).dated()
    # Pre-aggregate by customer so that the six grouping sets expand fewer rows.
    agg_exprs = (
        count("*").alias("count_order"),
        count_status(DONE),
        count_not_done(),
        total().alias("money"),
    )
    customer_totals = star.per_customer(*agg_exprs, by=("order_month", category()))
    periods = (["order_month"], ["year"], [])
    grouping_sets = [*periods, *([*period, "product_type"] for period in periods)]
    totals = customer_totals.withColumn("year", trunc("order_month", "year"))
    totals = totals.groupingSets(
        grouping_sets, "order_month", "year", "product_type"
    ).agg(
        F.sum("count_order").alias("count_order"),
        count_distinct("customer_id").alias("customers"),
        F.sum("count_order_done").alias("count_order_done"),
        F.sum("count_order_not_done").alias("count_order_not_done"),
        total("money").alias("customer_money"),
    )
    return totals.select(
        coalesce(
            to_period("order_month"), date_format("year", "yyyy"), lit("all")
        ).alias("period"),
        isnull("product_type").alias("all_types"),
        coalesce("product_type", lit("")).alias("product_type"),
        "count_order",
        "customers",
        "count_order_done",
        "count_order_not_done",
        "customer_money",
        commission(col("customer_money")).alias("platform_money"),
    )


def top_products_per_category(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, top: int = 5
) -> DataFrame:
    """List the top products per category and month, ranked by revenue, then order count, then product ID.

    Ranking needs only a count per product and month. Distinct customers are counted for the top products
    only, since counting them for all products would make a task hold nearly every order in memory.
    """
    star = read_star(spark, input_dir, output_dir).dated()
    key_cols = ["product_id", "order_month"]

    def join_dimensions(df: DataFrame) -> DataFrame:
        df = df.join(star.craftsmen.select("craftsman_id"), "craftsman_id")
        return df.join(star.customers.select("customer_id"), "customer_id")

    facts = star.facts.select(
        "product_id", "craftsman_id", "customer_id", order_month()
    )
    products = star.products.where(
        all_not_null(["product_type", "product_price"])
    ).groupBy("product_id", "product_type")
    prices = products.agg(total().alias("price"), count("*").alias("listings"))
    sales = join_dimensions(facts).groupBy(*key_cols).count().join(prices, "product_id")
    revenue = (col("price") * col("count")).cast("decimal(25,2)").alias("money")
    sales = sales.select(
        "product_type",
        *key_cols,
        revenue,
        (col("listings") * col("count")).alias("count_order")
    )
    sort_cols = [desc("money"), desc("count_order"), "product_id"]
    top_products = measured(
        top_per_group(sales, ["product_type", "order_month"], sort_cols, keep=top)
    )
    orders = join_dimensions(facts.join(top_products, key_cols, "left_semi")).groupBy(
        *key_cols
    )
    top_products = with_report_period(
        top_products.join(
            orders.agg(count_distinct("customer_id").alias("customers")), key_cols
        )
    )
    return top_products.join(
        star.products.select("product_id", "product_name"), "product_id"
    ).select(
        "product_type",
        "report_period",
        "position",
        "product_id",
        "product_name",
        "money",
        "count_order",
        "customers",
    )
