"""Group duplicates into connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A single component
may hold a third of a corpus, and all of its members end up pointing at one node. To handle this
skew, each node's degree is computed and the edges of high-degree nodes are salted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from starloom.operators.joins import (
    MAX_BROADCAST_IDS,
    ROWS_PER_SALT,
    salted_lookup_join,
)
from starloom.session import (
    get_broadcast_threshold,
    checkpoint,
    scratch,
    materialize_with_metrics,
)


def find_duplicate_groups(edges_df: DataFrame) -> DataFrame:
    """Return (``id``, ``component_id``) for each id in a two-column edge list that is connected to a smaller id."""
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).where("high != low")
    edges_df = checkpoint(edges_df.distinct())
    while True:
        with scratch(edges_df.sparkSession):
            nodes_df, metrics = materialize_with_metrics(
                _find_unconverged_nodes(edges_df),
                nodes=count("*"),
                most_lower=F.max("lower"),
            )
            if not metrics["nodes"]:
                return edges_df.toDF("id", "component_id")
            can_broadcast = (
                metrics["nodes"] <= MAX_BROADCAST_IDS
                and get_broadcast_threshold(edges_df.sparkSession) >= 0
            )
            edges_df = checkpoint(
                _small_star(
                    _large_star(edges_df, nodes_df, can_broadcast),
                    metrics["most_lower"] > ROWS_PER_SALT,
                )
            )


def with_component_ids(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's ``component_id``, defaulting to its own ``id`` if it has no match in ``components_df``."""
    return df.join(components_df, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with degree > 1 and ``lower`` neighbours, with the ``lowest`` of each. Converged stars have none."""
    edges_by_node = edges_df.select(
        explode(array("high", "low")).alias("node"), "low"
    ).groupBy("node")
    lower_count = count_if(col("low") < col("node")).alias("lower")
    return edges_by_node.agg(
        F.min("low").alias("lowest"), count("*").alias("degree"), lower_count
    ).where("degree > 1 AND lower > 0")


def _large_star(
    edges_df: DataFrame, nodes_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour. No node's lower-neighbour count increases."""
    lookup_df = nodes_df.withColumnRenamed("node", "low")
    new_edge_cols = ("high", coalesce("lowest", "low").alias("low"))
    if can_broadcast:
        return edges_df.join(broadcast(lookup_df), "low", "left").select(*new_edge_cols)
    return checkpoint(
        salted_lookup_join(
            edges_df, lookup_df, ["low"], size="degree", spread_by="high", how="left"
        ).select(*new_edge_cols)
    )


def _small_star(edges_df: DataFrame, is_skewed: bool) -> DataFrame:
    """Reconnect each node and its lower neighbours to the lowest of them."""
    if is_skewed:
        lookup_df = edges_df.groupBy("high").agg(
            F.min("low").alias("lowest"), count("*").alias("degree")
        )
        with_lowest_df = salted_lookup_join(
            edges_df, lookup_df, ["high"], size="degree", spread_by="low"
        )
    else:
        with_lowest_df = edges_df.withColumn(
            "lowest", F.min("low").over(Window.partitionBy("high"))
        )
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_lowest_df.select(
        node.alias("high"), col("lowest").alias("low")
    ).distinct()
