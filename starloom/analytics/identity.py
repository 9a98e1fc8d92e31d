"""Entity resolution for duplicate customers that exact natural-key matching misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nullif, trim

from starloom.functions.keys import all_not_null
from starloom.functions.text import lower_ascii
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.members import CUSTOMERS
from starloom.session import checkpoint
from starloom.sources.tables import D_CUSTOMER, F_ORDER, SOURCE_CUSTOMERS
from starloom.sources.warehouse import Warehouse


def source_near_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find source customers that a merge would insert even though they fuzzy-match an existing customer.

    A match requires the same birthday and an edit distance of at most two for each of name and email,
    ignoring ASCII case. All matching pairs are returned.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    identity_cols = [*CUSTOMERS.key, "customer_birthday"]
    lowercase_cols = {
        "name": lower_ascii("customer_name"),
        "email": lower_ascii("customer_email"),
    }
    customers = warehouse.read(D_CUSTOMER).where(all_not_null(CUSTOMERS.key))
    source = (
        warehouse.read(SOURCE_CUSTOMERS)
        .where(all_not_null(identity_cols))
        .select(*identity_cols)
        .distinct()
    )
    inserts = lookup_join(
        source, customers.select(*CUSTOMERS.key).distinct(), CUSTOMERS.key, "left_anti"
    )
    inserts = checkpoint(inserts.withColumns(lowercase_cols))
    existing = customers.where(all_not_null(identity_cols)).withColumns(lowercase_cols)

    pairs = find_similar_pairs(
        inserts, existing, equal=["customer_birthday"], texts=list(lowercase_cols)
    )
    existing_ids = existing.selectExpr(
        "customer_id", "customer_birthday", "name AS right_name", "email AS right_email"
    )
    matches = pairs.join(inserts, ["customer_birthday", "name", "email"])
    matches = matches.join(
        existing_ids, ["customer_birthday", "right_name", "right_email"]
    )
    return matches.select(
        *identity_cols, "customer_id", "name_distance", "email_distance"
    )


def _normalize_text(col_name: str) -> Column:
    return nullif(lower_ascii(trim(col_name)), lit(""))


def _with_group_min(
    df: DataFrame, value_col: str, group_cols: list[str], output_col: str
) -> DataFrame:
    """Add each group's minimum ``value_col`` as ``output_col``, dropping rows with a null in the group key."""
    non_null = df.where(all_not_null(group_cols))
    return lookup_join(
        non_null,
        non_null.groupBy(*group_cols).agg(F.min(value_col).alias(output_col)),
        group_cols,
    )


def customer_identity_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customer records that are transitively linked by email, or by name and birthday.

    Surrounding spaces and ASCII case are ignored. Rows sharing an email are first collapsed into one
    ``mailbox`` node. Nodes sharing a name and birthday are then linked to the smallest ID among them.
    The graph therefore has at most one edge per row, even if many rows share a placeholder value.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    accounts = warehouse.read(D_CUSTOMER).select(
        "customer_id",
        _normalize_text("customer_email").alias("email"),
        _normalize_text("customer_name").alias("name"),
        "customer_birthday",
    )
    without_email = accounts.where(isnull("email")).withColumn(
        "mailbox", col("customer_id")
    )
    with_email = _with_group_min(accounts, "customer_id", ["email"], "mailbox")
    accounts = checkpoint(with_email.unionByName(without_email).drop("email"))

    edges = _with_group_min(
        accounts, "mailbox", ["name", "customer_birthday"], "namesake"
    )
    components = connected_components(edges, "mailbox", "namesake").withColumnRenamed(
        "node", "mailbox"
    )
    members = accounts.join(components, "mailbox", "left")
    members = members.select(
        "customer_id", coalesce("component", "mailbox").alias("person_id")
    )

    order_counts = warehouse.read(F_ORDER).groupBy("customer_id").count()
    clusters = members.join(order_counts, "customer_id", "left").groupBy("person_id")
    clusters = clusters.agg(
        count("*").alias("accounts"),
        coalesce(F.sum("count"), lit(0)).alias("person_orders"),
    )
    return lookup_join(members, clusters, "person_id").select(
        "customer_id", "person_id", "accounts", "person_orders"
    )
