"""Reconstruct attribute history that the dimension tables do not track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lag,
    lead,
    lit,
)

from starloom.functions.keys import all_not_null
from starloom.operators.joins import lookup_join
from starloom.operators.ranking import add_row_number_and_lag
from starloom.plans.members import CRAFTSMEN, PRODUCTS
from starloom.sources.tables import D_PRODUCT, F_ORDER, SOURCE_ORDERS
from starloom.sources.warehouse import Warehouse


def product_price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group products that differ only in price into versions of one article, ordered by first sale.

    The number of prices per article is unbounded, so version numbering avoids a window partitioned by article.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    products = warehouse.read(D_PRODUCT).where(all_not_null(PRODUCTS.key))
    article_key = ["product_name", "product_description"]
    articles = products.groupBy(*article_key).agg(
        F.min("product_id").alias("article_id")
    )
    sales = warehouse.read(F_ORDER).groupBy("product_id")
    sales = sales.agg(
        count("*").alias("orders"),
        F.min("order_created_date").alias("first_order"),
        F.max("order_created_date").alias("last_order"),
    )
    prices = lookup_join(products, articles, article_key).join(
        sales, "product_id", "left"
    )
    prices = prices.groupBy("article_id", "product_price").agg(
        F.min("product_id").alias("product_id"),
        coalesce(F.sum("orders"), lit(0)).alias("orders"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    by_first_sale = [asc_nulls_last("first_order"), "product_id"]
    versions = add_row_number_and_lag(
        prices, ["article_id"], by_first_sale, previous=["product_price"]
    )
    return versions.select(
        "product_id",
        "article_id",
        col("position").cast("int").alias("version"),
        "product_price",
        (col("product_price") - col("previous_product_price")).alias("price_change"),
        "orders",
        "first_order",
        "last_order",
    )


def craftsman_address_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 address history for each craftsman from the source orders.

    If a day has multiple addresses, the lexicographically greatest is used. The windows run over one
    row per craftsman and day, so partition size is bounded by the date range.
    """
    key_cols = CRAFTSMEN.key
    address_col = "craftsman_address"
    date_col = "order_created_date"
    orders = (
        Warehouse(spark, input_dir, output_dir)
        .read(SOURCE_ORDERS)
        .where(all_not_null([*key_cols, address_col, date_col]))
    )
    daily_addresses = orders.groupBy(*key_cols, date_col).agg(
        F.max(address_col).alias(address_col)
    )

    craftsman_window = Window.partitionBy(*key_cols).orderBy(date_col)
    flagged = daily_addresses.withColumn(
        "moved", ~equal_null(address_col, lag(address_col).over(craftsman_window))
    )
    versions = flagged.withColumn(
        "version", count_if("moved").over(craftsman_window).cast("int")
    )
    versions = versions.groupBy(*key_cols, "version", address_col).agg(
        F.min(date_col).alias("valid_from"), count("*").alias("order_days")
    )
    valid_to = lead("valid_from").over(Window.partitionBy(*key_cols).orderBy("version"))
    return versions.select(
        *key_cols,
        "version",
        address_col,
        "valid_from",
        valid_to.alias("valid_to"),
        "order_days"
    )
