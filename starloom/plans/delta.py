"""Change detection: which orders were added or changed since the datamart's last load."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
)

from starloom.functions.calendar import (
    INITIAL_WATERMARK,
    midnight_literal,
    to_period,
    timestamp_literal,
)
from starloom.functions.money import total
from starloom.operators.joins import prefix_columns, key_join_condition
from starloom.operators.pruning import build_bloom_filter
from starloom.plans.star import Star, days_to_completion, order_month
from starloom.session import get_broadcast_threshold, is_broadcastable
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import LOAD_DATES, DIMENSION_ID_COLUMNS

DIMENSION_LOAD_TIMES = (
    "craftsman_load_dttm",
    "customer_load_dttm",
    "products_load_dttm",
)
ALL_LOAD_TIMES = ("load_dttm", *DIMENSION_LOAD_TIMES)
CHANGE_FLAGS = {
    "order_changed": "load_dttm",
    "customer_changed": "customer_load_dttm",
    "craftsman_changed": "craftsman_load_dttm",
    "product_changed": "products_load_dttm",
}

_ID_BYTES = 8


def get_watermark(snapshot: Snapshot) -> date:
    """Return the maximum logged load date, which is not necessarily the most recently logged one.

    A slow or restarted load can commit after the log has advanced past its run time. In that case the
    watermark is rewound to just before that load until a refresh publishes it, so its rows are not missed.
    """
    max_logged_date = (
        snapshot.read(LOAD_DATES).agg(F.max("load_dttm")).first()[0]
        or INITIAL_WATERMARK
    )
    if snapshot.commit.unlogged_load is None:
        return max_logged_date
    before_unlogged_load = datetime.fromisoformat(
        snapshot.commit.unlogged_load
    ) - timedelta(microseconds=1)
    return min(max_logged_date, before_unlogged_load.date())


def changed_since(watermark: date) -> Column:
    """Return a predicate for orders whose fact or dimension rows were loaded after 00:00 on the watermark date.

    Loads from that date are reprocessed by the next refresh, which is safe as it recomputes rather than accumulates.
    """
    return greatest(*ALL_LOAD_TIMES) > midnight_literal(watermark)


def _prune_unchanged_facts(star: Star, watermark: date) -> Star:
    """Filter out fact rows that cannot be in the delta at scan time, so that no join shuffles them.

    The changed dimension ids are counted and then broadcast. If they exceed the broadcast threshold, a Bloom
    filter is used instead. If too many changed for pruning to be selective, the star is returned as is.
    """
    is_changed = col("load_dttm") > midnight_literal(watermark)
    dimensions = {
        "customer_id": star.customers,
        "craftsman_id": star.craftsmen,
        "product_id": star.products,
    }
    load_times = reduce(
        DataFrame.union, (dim_df.select("load_dttm") for dim_df in dimensions.values())
    )
    changed_count, unchanged_count = load_times.agg(
        count_if(is_changed), count_if(~is_changed)
    ).first()
    if changed_count > unchanged_count:
        return star
    if changed_count * _ID_BYTES > get_broadcast_threshold(load_times.sparkSession):
        changed_ids = (
            dim_df.where(is_changed).select(id_column)
            for id_column, dim_df in dimensions.items()
        )
        return star.where(is_changed | build_bloom_filter(*changed_ids))

    facts = star.facts
    for id_column, dim_df in dimensions.items():
        ids = prefix_columns(dim_df.where(is_changed), "changed_", [id_column])
        facts = facts.join(
            broadcast(ids), key_join_condition([id_column], "changed_"), "left"
        )
    has_changed_dimension = isnotnull(
        coalesce(*(f"changed_{id_column}" for id_column in dimensions))
    )
    return replace(
        star,
        facts=facts.where(is_changed | has_changed_dimension).select(
            *star.facts.columns
        ),
    )


def changed_orders(star: Star, watermark: date) -> DataFrame:
    return (
        _prune_unchanged_facts(star, watermark).orders().where(changed_since(watermark))
    )


def aggregate_by_change_flags(
    star: Star, watermark: date, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``orders`` and ``money`` by customer and ``CHANGE_FLAGS``; ``in_delta`` is true if any flag is set."""
    flags = {
        flag: (col(load_time) > midnight_literal(watermark)).alias(flag)
        for flag, load_time in CHANGE_FLAGS.items()
    }
    customer_changed = flags.pop("customer_changed")
    grouped = star.sales().groupBy("customer_id", *by, *flags.values())
    totals = grouped.agg(count("*").alias("orders"), total().alias("money"))
    flagged = star.with_customers(totals).select(*totals.columns, customer_changed)
    return flagged.withColumn("in_delta", greatest(*CHANGE_FLAGS))


def get_datamart_customers(datamart: DataFrame) -> DataFrame:
    """Return one row per datamart customer, so that joining to it never duplicates an order."""
    return datamart.groupBy("customer_id").agg(
        F.min("id").alias("exist_customer_id"), count("*").alias("datamart_rows")
    )


def delta(star: Star, datamart: DataFrame, watermark: date) -> DataFrame:
    """Return the changed orders; ``exist_customer_id`` and ``datamart_rows`` are null for new customers.

    For a large fact table the result is sorted by customer. When written in that order, repeated customer
    attributes compress well, and partial aggregation by customer does most of the work before the shuffle.
    """
    # Rebalance, as in ``lookup_join``, so that the next join can still split a skewed customer partition.
    customers = star.customers.join(
        get_datamart_customers(datamart), "customer_id", "left"
    ).hint("rebalance")
    craftsmen = star.craftsmen.selectExpr(
        "craftsman_id", "load_dttm AS craftsman_load_dttm"
    )
    products = star.products.select(
        "product_id", "product_price", "product_type", "load_dttm"
    )
    products = products.withColumnRenamed("load_dttm", "products_load_dttm")
    # A sort-merge join sorts the orders while they are still narrow, so the columns it adds compress well.
    if not is_broadcastable(star.facts):
        customers = customers.hint("merge")
        products = products if is_broadcastable(products) else products.hint("merge")
    star = replace(_prune_unchanged_facts(star, watermark), customers=customers)
    order_changed = (col("load_dttm") > midnight_literal(watermark)).alias(
        "order_changed"
    )
    orders = star.facts.select(
        "order_id",
        *DIMENSION_ID_COLUMNS,
        order_month(),
        order_changed,
        "order_status",
        days_to_completion(),
    )
    if is_broadcastable(craftsmen):
        orders = star.with_customers(orders.join(products, "product_id")).join(
            craftsmen, "craftsman_id"
        )
    else:
        orders = star.with_customers(
            orders.join(craftsmen, "craftsman_id").join(products, "product_id")
        )
    delta_df = orders.where(
        col("order_changed")
        | (greatest(*DIMENSION_LOAD_TIMES) > midnight_literal(watermark))
    )
    return delta_df.withColumn("report_period", to_period("order_month"))


def get_existing_customers(delta_df: DataFrame) -> DataFrame:
    """Return one row per customer in the delta who already exists in the datamart."""
    by_existing_customer = delta_df.where(isnotnull("exist_customer_id")).groupBy(
        "customer_id", "datamart_rows"
    )
    return by_existing_customer.agg(count("*").alias("delta_orders"))


def latest_load_time(columns: Sequence[str], run_time: datetime) -> Column:
    """Return an aggregate expression for the latest load time, defaulting to the run time if there are no rows."""
    return coalesce(
        array_max(array(*(F.max(name) for name in columns))),
        timestamp_literal(run_time),
    )
