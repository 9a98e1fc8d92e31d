"""Denormalized views of orders over the star schema."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff, greatest, isnotnull, lit, trunc

from starloom.functions.calendar import to_period
from starloom.operators.pruning import build_bloom_filter
from starloom.session import is_broadcastable
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, F_ORDER
from starloom.sources.warehouse import Warehouse

MISSING_FLAGS = ("customer_missing", "craftsman_missing", "product_missing")


def order_month() -> Column:
    """Truncate the order creation date to the first day of its month."""
    return trunc("order_created_date", "month").alias("order_month")


def days_to_completion() -> Column:
    return datediff("order_completion_date", "order_created_date").alias(
        "diff_order_date"
    )


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimensions. An *order* is a fact row with a match in every dimension.

    The dimensions grow with the data, so none gets a broadcast hint. Each join has a plain table on
    its right side, a plan shape that lets adaptive query execution (AQE) split skewed partitions.
    """

    facts: DataFrame
    customers: DataFrame
    craftsmen: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot, facts: DataFrame | None = None) -> "Star":
        """Read the star from a snapshot, using ``facts`` instead of the stored fact table if given."""
        dimensions = D_CUSTOMER, D_CRAFTSMAN, D_PRODUCT
        if facts is None:
            return cls(*snapshot.read_all(F_ORDER, *dimensions))
        return cls(facts, *snapshot.read_all(*dimensions))

    def where(self, condition: Column | str) -> "Star":
        """Filter the fact rows by a condition."""
        return replace(self, facts=self.facts.where(condition))

    def dated(self) -> "Star":
        return self.where(isnotnull("order_created_date"))

    def for_customers(self, selected_customers: DataFrame) -> "Star":
        """Restrict the star to the full history of the customers in a stored table with one row per customer.

        The fact table is pruned at scan time. If there are too many ids to broadcast, a Bloom filter is used,
        and its false positives are removed only when the customers are joined.
        """
        ids = selected_customers.select("customer_id")
        facts = (
            self.facts.join(ids, "customer_id", "left_semi")
            if is_broadcastable(ids)
            else self.facts.where(build_bloom_filter(ids))
        )
        return replace(
            self,
            facts=facts,
            customers=self.customers.join(ids, "customer_id", "left_semi"),
        )

    def sales(self) -> DataFrame:
        """Join the fact rows to the product and craftsman dimensions.

        Customer reports start from this and join the customer dimension after aggregating.
        """
        products = self.products.withColumnRenamed("load_dttm", "products_load_dttm")
        craftsmen = self.craftsmen.withColumnRenamed("load_dttm", "craftsman_load_dttm")
        return (
            self.facts.join(craftsmen, "craftsman_id")
            .join(products, "product_id")
            .withColumns(
                {
                    "diff_order_date": days_to_completion(),
                    "order_month": order_month(),
                    "report_period": to_period("order_created_date"),
                }
            )
        )

    def with_customers(self, df: DataFrame) -> DataFrame:
        """Join the customer dimension, dropping rows with no matching customer."""
        return df.join(
            self.customers.withColumnRenamed("load_dttm", "customer_load_dttm"),
            "customer_id",
        )

    def orders(self) -> DataFrame:
        """Return every order with all columns of the three dimensions."""
        return self.with_customers(self.sales())

    def checked_facts(self) -> DataFrame:
        """Return every fact row with its price, the ``MISSING_FLAGS`` and ``is_orphan`` (true if any flag is set)."""
        facts = self.facts
        for flag, dim_df in zip(
            MISSING_FLAGS, (self.customers, self.craftsmen, self.products)
        ):
            flagged_dim = dim_df.drop("load_dttm").withColumn(flag, lit(False))
            facts = facts.join(flagged_dim, flag.replace("_missing", "_id"), "left")
        return facts.fillna(True, MISSING_FLAGS).withColumn(
            "is_orphan", greatest(*MISSING_FLAGS)
        )

    def per_customer(
        self, *aggregates: Column, by: tuple[Column | str, ...] = ()
    ) -> DataFrame:
        """Aggregate sales by customer, then drop customers that are missing from the dimension."""
        totals = self.sales().groupBy("customer_id", *by).agg(*aggregates)
        return totals.join(self.customers, "customer_id", "left_semi")


def read_star(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> Star:
    return Star.of(Warehouse(spark, input_dir, output_dir))
