"""Data quality checks on an external source before it is loaded."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.functions.calendar import to_period
from starloom.functions.keys import all_not_null
from starloom.functions.money import total
from starloom.operators.codes import encode_keys
from starloom.operators.joins import lookup_join
from starloom.plans.members import (
    CRAFTSMEN,
    DIMENSIONS,
    NATURAL_KEYS,
    PRODUCTS,
    Dimension,
    natural_key_columns,
    get_min_id_per_key,
    extract_source_members,
)
from starloom.plans.staging import Source, has_complete_keys
from starloom.session import is_broadcastable
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    F_ORDER,
    ORDER_LIFECYCLE_COLUMNS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    Table,
)
from starloom.sources.warehouse import Warehouse


def staging_row_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows remaining after each staging step, as a pre-merge check."""
    source = Source.of(Warehouse(spark, input_dir, output_dir))
    stages = {
        "orders_read": source.orders,
        "customers_read": source.customers,
        "orders_landed": source.orders.distinct(),
        "customers_landed": source.customers.distinct(),
        "craftsman_versions": source.orders.select(
            *CRAFTSMEN.key, *CRAFTSMEN.attributes
        ).distinct(),
        "product_versions": source.orders.select(
            *PRODUCTS.key, *PRODUCTS.attributes
        ).distinct(),
        "orders_staged": source.keyed_orders()
        .select(*NATURAL_KEYS, *ORDER_LIFECYCLE_COLUMNS)
        .distinct(),
    }
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)


def _profile_table(snapshot: Snapshot, table: Table) -> DataFrame:
    """Profile a table in a single scan, deriving all statistics from (column, value) counts."""
    string_values = array(*(col(name).cast("string") for name in table.columns))
    value_counts = (
        snapshot.read(table)
        .select(posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    value, frequency = col("value"), col("count")
    stats = value_counts.groupBy("place").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), frequency)).alias("top_count"),
        F.sum(when(value == "", frequency)).alias("empty_count"),
        F.sum(when(value.startswith(" ") | value.endswith(" "), frequency)).alias(
            "padded_count"
        ),
        F.max(length(value)).alias("max_length"),
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    string_count_columns = ["empty_count", "padded_count"]
    column_names = snapshot.spark.range(1).select(
        posexplode(lit(list(table.columns))).alias("place", "column_name")
    )
    profile = column_names.join(stats, "place", "left").fillna(
        0, count_columns + string_count_columns
    )
    is_string = col("column_name").isin(
        [name for name, dtype in table.columns.items() if dtype == "string"]
    )
    return profile.select(
        lit(table.name).alias("table_name"),
        "column_name",
        *count_columns,
        *(
            when(is_string, col(name)).alias(name)
            for name in (*string_count_columns, "max_length")
        ),
    )


def source_column_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every source column with exact counts of null, distinct, most frequent, empty and padded values."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return _profile_table(warehouse, SOURCE_ORDERS).union(
        _profile_table(warehouse, SOURCE_CUSTOMERS)
    )


def _find_key_conflicts(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    key = list(dimension.key)
    versions = (
        snapshot.read(dimension.source)
        .where(all_not_null(key))
        .select(*key, *dimension.attributes)
        .distinct()
    )
    source_counts = versions.groupBy(*key).agg(count("*").alias("source_versions"))
    count_columns = ["source_versions", "warehouse_rows"]
    key_counts = source_counts.join(
        get_min_id_per_key(snapshot.read(dimension.table), dimension), key, "full"
    ).fillna(0, count_columns)
    return key_counts.where(greatest(*count_columns) > 1).select(
        *natural_key_columns(dimension), *count_columns, "lowest_id"
    )


def merge_key_conflicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the natural keys with multiple versions in the source or multiple rows in their dimension."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return reduce(
        DataFrame.union,
        (_find_key_conflicts(warehouse, dimension) for dimension in DIMENSIONS),
    )


def _find_overwritten_values(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    latest_members = extract_source_members(
        snapshot.read(dimension.source).where(all_not_null(dimension.key)), dimension
    )
    latest_members = latest_members.select(
        *dimension.key, struct(*dimension.attributes).alias("winner")
    )
    comparisons = [
        struct(
            lit(name.removeprefix(f"{dimension.name}_")).alias("attribute"),
            col(name).cast("string").alias("old_value"),
            col("winner")[name].cast("string").alias("new_value"),
        )
        for name in dimension.attributes
    ]
    matched = snapshot.read(dimension.table).join(latest_members, list(dimension.key))
    return matched.select(
        lit(dimension.name).alias("dimension"),
        col(dimension.id_column).alias("member_id"),
        inline(array(*comparisons)),
    ).where(~equal_null("old_value", "new_value"))


def dimension_change_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the attribute values that loading the source would overwrite in the three dimensions."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return reduce(
        DataFrame.union,
        (_find_overwritten_values(warehouse, dimension) for dimension in DIMENSIONS),
    )


def _encode_member_key(snapshot: Snapshot, dimension: Dimension) -> Column:
    """Encode a member's non-null natural key as a single column, consistently across source and warehouse."""
    key = dimension.key
    dfs = snapshot.read_all(dimension.source, dimension.table)
    if is_broadcastable(*snapshot.read_all(SOURCE_ORDERS, F_ORDER)):
        return struct(*key).alias(dimension.name)
    distinct_keys = (
        reduce(DataFrame.union, (df.select(*key) for df in dfs))
        .where(all_not_null(key))
        .distinct()
    )
    encoded_key, _ = encode_keys(distinct_keys, key, dimension.name)
    return encoded_key.alias(dimension.name)


def source_warehouse_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the orders per month that are in the source only, the warehouse only, or both.

    Orders are compared by natural keys, dates and status, so surrogate keys and duplicates are ignored.
    The natural keys are encoded to reduce shuffle size.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    source = Source.of(warehouse)
    warehouse_orders = warehouse.read(F_ORDER)
    customer_key, craftsman_key, product_key = (
        _encode_member_key(warehouse, dimension) for dimension in DIMENSIONS
    )
    source_orders = source.orders.where(has_complete_keys()).select(
        "customer_id",
        craftsman_key,
        product_key,
        "product_price",
        *ORDER_LIFECYCLE_COLUMNS,
    )
    source_orders = lookup_join(
        source_orders,
        source.customer_keys().select("customer_id", customer_key),
        "customer_id",
    )
    for dimension, columns in zip(
        DIMENSIONS, ([customer_key], [craftsman_key], [product_key, "product_price"])
    ):
        members = warehouse.read(dimension.table).where(all_not_null(dimension.key))
        warehouse_orders = warehouse_orders.join(
            members.select(dimension.id_column, *columns), dimension.id_column
        )
    match_key = [
        *(dimension.name for dimension in DIMENSIONS),
        "product_price",
        *ORDER_LIFECYCLE_COLUMNS,
    ]
    orders = (
        source_orders.select(*match_key, lit(True).alias("from_source"))
        .union(warehouse_orders.select(*match_key, lit(False)))
        .where(isnotnull("order_created_date"))
        .groupBy(*match_key)
        .agg(
            bool_or("from_source").alias("in_source"),
            bool_and("from_source").alias("only_there"),
        )
    )
    in_source = col("in_source")
    source_only = col("only_there")
    return orders.groupBy(to_period("order_created_date").alias("report_period")).agg(
        count_if(in_source & ~source_only).alias("in_both"),
        count_if(source_only).alias("source_only"),
        count_if(~in_source).alias("warehouse_only"),
        total(when(source_only, col("product_price"))).alias("source_only_money"),
    )
