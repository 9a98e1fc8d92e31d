"""Definitions of the three dimensions, and deduplication of source rows to one row per dimension member."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starloom.functions.keys import all_not_null
from starloom.sources.tables import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    Table,
)


@dataclass(frozen=True)
class Dimension:
    """Load configuration for a dimension.

    ``key`` is the natural key, which identifies a member across source and warehouse, and a load
    overwrites the ``attributes``. For each key, the source row with the greatest ``recency`` is kept,
    with ties broken by the greatest attributes. Rows with a null in the key cannot be matched; they
    are treated as separate members if they differ in key, attributes or ``source_id``.
    """

    name: str
    table: Table
    source: Table
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    recency: str
    source_id: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.table.key[0]


CUSTOMERS = Dimension(
    "customer",
    D_CUSTOMER,
    SOURCE_CUSTOMERS,
    key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
    recency="customer_id",
    source_id=("customer_id",),
)
CRAFTSMEN = Dimension(
    "craftsman",
    D_CRAFTSMAN,
    SOURCE_ORDERS,
    key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
    recency="order_created_date",
)
PRODUCTS = Dimension(
    "product",
    D_PRODUCT,
    SOURCE_ORDERS,
    key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
    recency="order_created_date",
)
DIMENSIONS = (CUSTOMERS, CRAFTSMEN, PRODUCTS)
NATURAL_KEYS = (*CUSTOMERS.key, *CRAFTSMEN.key, *PRODUCTS.key)


def deduplicate_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest version of each member, with its input row count in ``source_versions``.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    null_key_group = when(
        ~all_not_null(dimension.key),
        struct(*dimension.attributes, *dimension.source_id),
    )
    members = df.groupBy(*dimension.key, null_key_group.alias("unkeyed")).agg(
        F.max(struct(dimension.recency, *dimension.attributes)).alias("winner"),
        count("*").alias("source_versions"),
    )
    return members.select(*dimension.key, "winner.*", "source_versions")


def extract_source_members(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract the dimension members from a source table, each with its number of distinct versions.

    A hash aggregation first removes exact duplicates and other rows with the same version, so only
    the few distinct versions are sorted to find the latest.
    """
    versions = source_df.groupBy(
        *dimension.key, *dimension.attributes, *_unkeyed_source_id(dimension)
    )
    return deduplicate_members(
        versions.agg(F.max(dimension.recency).alias(dimension.recency)), dimension
    )


def _unkeyed_source_id(dimension: Dimension) -> list[Column]:
    return [
        when(~all_not_null(dimension.key), col(name)).alias(f"unkeyed_{name}")
        for name in dimension.source_id
    ]


def get_min_id_per_key(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Resolve each natural key without nulls to its lowest surrogate key, and count its dimension rows."""
    by_key = dim_df.where(all_not_null(dimension.key)).groupBy(*dimension.key)
    return by_key.agg(
        F.min(dimension.id_column).alias("lowest_id"),
        count("*").alias("warehouse_rows"),
    )


def natural_key_columns(dimension: Dimension) -> list[Column]:
    """Return the natural key columns in a schema common to all three dimensions."""
    name_column, detail_column, *price_columns = dimension.key
    return [
        lit(dimension.name).alias("dimension"),
        col(name_column).alias("key_name"),
        col(detail_column).alias("key_detail"),
        (col(price_columns[0]) if price_columns else lit(None))
        .cast("decimal(15,2)")
        .alias("key_price"),
    ]
