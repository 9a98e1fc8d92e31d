"""Data quality checks for fact rows that are dropped from reports or distort them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, to_date, when

from starloom.functions.keys import any_of
from starloom.functions.status import DONE, OPEN_STAGES, ORDER_STAGES
from starloom.plans.star import MISSING_FLAGS, read_star
from starloom.sources.tables import D_PRODUCT, F_ORDER, ORDER_KEY
from starloom.sources.warehouse import Warehouse


def orphan_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List fact rows dropped from all reports because a foreign key has no matching dimension row."""
    orphans = read_star(spark, input_dir, output_dir).checked_facts().where("is_orphan")
    return orphans.select(
        "order_id", *ORDER_KEY, *MISSING_FLAGS, col("product_price").alias("lost_money")
    )


def order_rule_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate fact rows against date, status and price rules, returning one row per violation."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    invalid_prices = warehouse.read(D_PRODUCT).where(
        "product_price IS NULL OR product_price <= 0"
    )
    invalid_prices = invalid_prices.select("product_id", lit(True).alias("bad_price"))

    status = col("order_status")
    created = col("order_created_date")
    completed = col("order_completion_date")
    rules = {
        "no_created_date": created.isNull(),
        "no_status": status.isNull(),
        "unknown_status": ~status.isin(*ORDER_STAGES),
        "done_without_completion": (status == DONE) & completed.isNull(),
        "completed_but_open": status.isin(*OPEN_STAGES) & completed.isNotNull(),
        "completed_before_created": completed < created,
        "completed_after_load": completed > to_date("load_dttm"),
        "bad_price": col("bad_price"),
    }
    violated_rule = explode(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    facts = (
        warehouse.read(F_ORDER)
        .join(invalid_prices, "product_id", "left")
        .where(any_of(rules.values()))
    )
    return facts.select("order_id", violated_rule.alias("rule"), "order_status").where(
        isnotnull("rule")
    )
