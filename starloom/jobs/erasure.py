"""Erase the personal data (PII) of dormant customers."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, to_date, when

from starloom.functions.calendar import date_literal
from starloom.operators.joins import anti_join
from starloom.plans.members import CUSTOMERS
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    CUSTOMER_COLUMNS,
    D_CUSTOMER,
    DATAMART,
    F_ORDER,
    SOURCE_CUSTOMERS,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

ERASED_BIRTHDAY = date(1900, 1, 1)
DORMANT_CUSTOMERS = Table("stage_dormant_customers", {"customer_id": "bigint"})
_PII_TABLES = (D_CUSTOMER, DATAMART)


def _find_dormant_customers(snapshot: Snapshot, cutoff: date) -> DataFrame:
    customers, facts, source_customers = snapshot.read_all(
        D_CUSTOMER, F_ORDER, SOURCE_CUSTOMERS
    )
    last_order_date = F.max(
        greatest("order_created_date", "order_completion_date")
    ).alias("last_order")
    customer_activity = customers.join(
        facts.groupBy("customer_id").agg(last_order_date), "customer_id", "left"
    )
    inactive = customer_activity.where(
        coalesce("last_order", to_date("load_dttm")) < date_literal(cutoff)
    )
    return anti_join(inactive, source_customers, CUSTOMERS.key)


def _read_with_erased_flag(snapshot: Snapshot, table: Table) -> DataFrame:
    dormant = snapshot.read(DORMANT_CUSTOMERS).withColumn("erased", lit(True))
    return (
        snapshot.read(table)
        .join(dormant, "customer_id", "left")
        .fillna(False, ["erased"])
    )


def _erase_pii(tx: Transaction, cutoff: date) -> None:
    tx.replace(DORMANT_CUSTOMERS, _find_dormant_customers(tx, cutoff))
    masks = dict.fromkeys(CUSTOMER_COLUMNS, concat(lit("erased-"), "customer_id"))
    masks["customer_birthday"] = date_literal(ERASED_BIRTHDAY)
    masked_columns = {
        name: when(col("erased"), mask).otherwise(col(name))
        for name, mask in masks.items()
    }
    for table in _PII_TABLES:
        tx.replace(table, _read_with_erased_flag(tx, table).withColumns(masked_columns))


def erase_dormant_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    cutoff: date = date(2022, 7, 8),
) -> DataFrame:
    """Mask the PII of customers last active before the cutoff, updating the dimension and datamart atomically.

    Last activity is the latest order creation or completion date, falling back to the customer's load date.
    Customers still in the source are skipped, since a load would reinsert them. Ids, orders and metrics
    are preserved. Returns every row of both tables with its PII columns and an ``erased`` flag.

    Both tables are fully rewritten rather than patched, so the files with the old values are no longer
    referenced and can be deleted. Staging and quarantine tables are not masked.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    warehouse.run_once(
        f"erase customers dormant before {cutoff}", partial(_erase_pii, cutoff=cutoff)
    )
    customers, datamart = (
        _read_with_erased_flag(warehouse, table).select(
            lit(table.name).alias("table_name"),
            col(*table.key).alias("row_id"),
            "customer_id",
            *CUSTOMER_COLUMNS,
            "erased",
        )
        for table in _PII_TABLES
    )
    return customers.union(datamart)
