"""Ingest source orders into a landing table as their files arrive."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import anti_join
from starloom.plans.staging import has_complete_keys
from starloom.sources.tables import BY_CREATION_MONTH, SOURCE_ORDERS, Table
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import FILES_PER_BATCH, commit_batches

ACCEPTED_ORDERS = Table(
    "landed_stream_orders", SOURCE_ORDERS.columns, month=BY_CREATION_MONTH
)
QUARANTINED_ORDERS = Table(
    "quarantine_stream_orders", SOURCE_ORDERS.columns, month=BY_CREATION_MONTH
)


def _ingest_batch(tx: Transaction, batch: DataFrame) -> None:
    for table, condition in (
        (ACCEPTED_ORDERS, has_complete_keys()),
        (QUARANTINED_ORDERS, ~has_complete_keys()),
    ):
        incoming_orders = batch.where(condition)
        existing_orders = tx.read_or_empty(
            table, tx.months_touched(table, incoming_orders)
        )
        tx.append(
            table,
            anti_join(
                incoming_orders.distinct(),
                existing_orders,
                list(table.columns),
                null_safe=True,
            ),
        )


def stream_land_source_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest and deduplicate source orders, regardless of how late duplicates arrive.

    Rows with a null customer id or key column go to a quarantine table instead of the landing
    table. Returns the union of both tables, with an ``accepted`` flag to distinguish them.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = warehouse.inputs.stream(SOURCE_ORDERS, files_per_batch)
    commit_batches(
        warehouse, "stream_land_source_orders", orders, _ingest_batch, poll_seconds
    )
    ingested_orders = warehouse.read_or_empty(ACCEPTED_ORDERS).union(
        warehouse.read_or_empty(QUARANTINED_ORDERS)
    )
    return ingested_orders.withColumn("accepted", has_complete_keys())
