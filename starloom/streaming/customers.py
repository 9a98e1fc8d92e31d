"""Keep the customer dimension current from a stream of source customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from starloom.functions.keys import all_not_null
from starloom.jobs import loading
from starloom.operators.joins import prefix_columns, key_join_condition
from starloom.operators.merge import get_changed_rows
from starloom.plans.members import CUSTOMERS, deduplicate_members
from starloom.sources.tables import CUSTOMER_COLUMNS, D_CUSTOMER, SOURCE_CUSTOMERS
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import FILES_PER_BATCH, commit_batches


def _upsert_customers(tx: Transaction, winners: DataFrame) -> None:
    staging_table = loading.staged_members(CUSTOMERS)
    tx.replace(staging_table, winners)
    tx.find_last_ids(D_CUSTOMER)
    merged = loading.upsert_members(
        tx, CUSTOMERS, tx.read(staging_table).where(all_not_null(CUSTOMERS.key))
    )
    tx.upsert(D_CUSTOMER, get_changed_rows(merged))
    loading.quarantine_members(tx, [CUSTOMERS])


def stream_merge_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert streamed source customers into ``d_customer``, quarantining rows with a null key column.

    The streaming state holds the latest version seen for each key, so a late-arriving older version
    never overwrites a newer one. Returns the full dimension, with each row's ``previous_id`` from
    before the stream started and a ``touched`` flag for rows inserted or updated since.
    """
    job = "stream_merge_customers"
    warehouse = Warehouse(spark, input_dir, output_dir)
    customers = warehouse.inputs.stream(SOURCE_CUSTOMERS, files_per_batch)
    commit_batches(
        warehouse,
        job,
        deduplicate_members(customers, CUSTOMERS),
        _upsert_customers,
        poll_seconds,
    )
    baseline = prefix_columns(
        warehouse.before(job).read(D_CUSTOMER), "old_", ["customer_id", "load_dttm"]
    )
    joined = warehouse.read(D_CUSTOMER).join(
        baseline, key_join_condition(["customer_id"], "old_"), "left"
    )
    is_modified = ~equal_null("load_dttm", "old_load_dttm")
    return joined.select(
        "customer_id",
        col("old_customer_id").alias("previous_id"),
        *CUSTOMER_COLUMNS,
        is_modified.alias("touched")
    )
