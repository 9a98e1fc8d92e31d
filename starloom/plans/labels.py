"""Enrich fact rows with dimension attributes while minimizing shuffles of wide string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, concat_ws, octet_length

from starloom.operators.joins import key_join_condition
from starloom.plans.star import Star
from starloom.session import get_broadcast_threshold, is_broadcastable

# Spark compares its broadcast threshold to compressed file sizes; rows expand by roughly this factor in memory.
_MAX_UNPACKED_COLUMNS = 5
_BYTES_PER_FIELD = 16


def _split_by_join_strategy(
    dimensions: Sequence[DataFrame],
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split dimensions by size into those that need a shuffle join (narrowest first) and those to broadcast."""
    shuffle_dims, broadcast_dims = [], []
    for dim_df in dimensions:
        if is_broadcastable(dim_df):
            broadcast_dims.append(dim_df)
            continue
        row_bytes = octet_length(
            concat_ws("", *dim_df.columns)
        ) + _BYTES_PER_FIELD * len(dim_df.columns)
        total_bytes, avg_row_bytes = (
            dim_df.agg(F.sum(row_bytes), avg(row_bytes))
            .toDF("size", "width")
            .fillna(0)
            .first()
        )
        if total_bytes <= _MAX_UNPACKED_COLUMNS * get_broadcast_threshold(
            dim_df.sparkSession
        ):
            broadcast_dims.append(broadcast(dim_df))
        else:
            shuffle_dims.append((avg_row_bytes, dim_df))
    return [
        dim_df for _, dim_df in sorted(shuffle_dims, key=lambda entry: entry[0])
    ], broadcast_dims


def join_dimension_attributes(
    star: Star, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the given dimension attributes to the fact rows; a left join keeps rows with no dimension match.

    Broadcast dimensions are joined last. If there are none, craftsman and product are looked up once per distinct
    pair. Either way the fact table is shuffled at most twice, carrying the attributes of only one dimension.
    """
    dimensions = {
        "customer_id": star.customers,
        "craftsman_id": star.craftsmen,
        "product_id": star.products,
    }
    customers, craftsmen, products = (
        dim_df.select(
            id_column, *(name for name in attributes if name in dim_df.columns)
        )
        for id_column, dim_df in dimensions.items()
    )

    def join_dimensions(df: DataFrame, *dim_dfs: DataFrame) -> DataFrame:
        for dim_df in dim_dfs:
            df = df.join(dim_df, dim_df.columns[0], how)
        return df

    shuffle_dims, broadcast_dims = _split_by_join_strategy(
        [customers, craftsmen, products]
    )
    if broadcast_dims:
        return join_dimensions(star.facts, *shuffle_dims, *broadcast_dims)
    join_keys = ["craftsman_id", "product_id"]
    craftsman_products = join_dimensions(
        star.facts.select(*join_keys).distinct(), craftsmen, products
    )
    craftsman_products = craftsman_products.withColumnsRenamed(
        {name: f"made_{name}" for name in join_keys}
    )
    orders = join_dimensions(star.facts, customers).join(
        craftsman_products, key_join_condition(join_keys, "made_", null_safe=True)
    )
    return orders.select(*star.facts.columns, *attributes)
