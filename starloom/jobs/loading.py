"""Steps shared by the batch and streaming loads of the star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from starloom.functions.calendar import timestamp_literal
from starloom.functions.keys import all_not_null
from starloom.operators.merge import (
    ACTION_COLUMN,
    INSERTED,
    KEPT,
    compute_inserts,
    merge,
)
from starloom.operators.pruning import build_range_filter
from starloom.plans.members import (
    CRAFTSMEN,
    DIMENSIONS,
    PRODUCTS,
    Dimension,
    natural_key_columns,
    extract_source_members,
)
from starloom.plans.staging import (
    SurrogateKeyLookup,
    Source,
    build_key_lookup,
    resolve_order_keys,
)
from starloom.session import is_broadcastable
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import (
    F_ORDER,
    FACT_KEY,
    LOAD_TIME_COLUMNS,
    DIMENSION_ID_COLUMNS,
    ORDER_LIFECYCLE_COLUMNS,
    SOURCE_ORDERS,
    Table,
)
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

_MEMBER_KEY = {
    "dimension": "string",
    "key_name": "string",
    "key_detail": "string",
    "key_price": "decimal(15,2)",
}

STAGED_ORDERS = Table(
    "stage_orders",
    {**DIMENSION_ID_COLUMNS, **ORDER_LIFECYCLE_COLUMNS},
    repetitive=tuple(ORDER_LIFECYCLE_COLUMNS),
)
SOURCE_CONFLICTS = Table(
    "source_conflicts",
    {**_MEMBER_KEY, "source_versions": "bigint", **LOAD_TIME_COLUMNS},
)
QUARANTINED_MEMBERS = Table(
    "quarantine_members", {**_MEMBER_KEY, "source_row": "string", **LOAD_TIME_COLUMNS}
)
QUARANTINED_ORDERS = Table(
    "quarantine_orders",
    {
        **SOURCE_ORDERS.columns,
        "copies": "bigint",
        "reason": "string",
        "job": "string",
        **LOAD_TIME_COLUMNS,
    },
)


def read_dimensions(tables: Snapshot) -> list[DataFrame]:
    return tables.read_all(*(dimension.table for dimension in DIMENSIONS))


def staged_members(dimension: Dimension) -> Table:
    column_names = (*dimension.key, *dimension.attributes, dimension.recency)
    schema = {name: dimension.source.columns[name] for name in column_names}
    return Table(f"stage_{dimension.name}", {**schema, "source_versions": "bigint"})


def stage_members(tx: Transaction, dimension: Dimension, source: DataFrame) -> None:
    """Stage the source's dimension members, so that the wide source table is scanned once per dimension."""
    tx.replace(staged_members(dimension), extract_source_members(source, dimension))


def read_pruned_dimensions(tx: Transaction) -> list[DataFrame]:
    """Read the dimensions pruned to the staged keys, so that a small load never shuffles a full dimension.

    Pruning is skipped if the staged keys are too large to broadcast, as the semi join would shuffle both sides.
    """
    staged = tx.read_all(*map(staged_members, DIMENSIONS))
    return [
        (
            df.join(members, list(dimension.key), "left_semi")
            if is_broadcastable(members.select(*dimension.key))
            else df
        )
        for dimension, df, members in zip(DIMENSIONS, read_dimensions(tx), staged)
    ]


def upsert_members(
    tx: Transaction,
    dimension: Dimension,
    members: DataFrame,
    only_changes: bool = False,
) -> DataFrame:
    """Return the dimension with ``members`` upserted. With ``only_changes``, unchanged rows keep their load timestamp."""
    return merge(
        tx.read(dimension.table),
        tx.stamped(members),
        key=dimension.key,
        id_column=dimension.id_column,
        last_id=tx.last_id(dimension.table),
        unless_equal=dimension.attributes if only_changes else (),
    )


def merge_staged_members(tx: Transaction, dimensions: Sequence[Dimension]) -> None:
    """Upsert the staged members and rewrite the dimensions. Every matched row gets the new load timestamp."""
    for dimension in dimensions:
        tx.replace(
            dimension.table,
            upsert_members(tx, dimension, tx.read(staged_members(dimension))),
        )
    report_conflicts(tx, dimensions)


def report_conflicts(tx: Transaction, dimensions: Sequence[Dimension]) -> None:
    """Record the natural keys that had conflicting versions in the source."""
    version_counts = (
        tx.read(staged_members(dimension)).select(
            *natural_key_columns(dimension), "source_versions"
        )
        for dimension in dimensions
    )
    tx.append(
        SOURCE_CONFLICTS,
        tx.stamped(
            reduce(DataFrame.union, version_counts).where("source_versions > 1")
        ),
    )


def quarantine_members(tx: Transaction, dimensions: Sequence[Dimension]) -> None:
    """Quarantine the staged members that have a null in their natural key."""

    def find_null_key_members(dimension: Dimension) -> DataFrame:
        source_row = to_json(struct(dimension.recency, *dimension.attributes)).alias(
            "source_row"
        )
        members = tx.read(staged_members(dimension))
        return members.where(~all_not_null(dimension.key)).select(
            *natural_key_columns(dimension), source_row
        )

    tx.append(
        QUARANTINED_MEMBERS,
        tx.stamped(reduce(DataFrame.union, map(find_null_key_members, dimensions))),
    )


def quarantine_orders(tx: Transaction, orders: DataFrame) -> None:
    tx.append(QUARANTINED_ORDERS, tx.stamped(orders).withColumn("job", lit(tx.job)))


def stage_orders(
    tx: Transaction,
    source: Source,
    customers: DataFrame,
    key_lookups: Sequence[SurrogateKeyLookup],
) -> None:
    """Stage the source orders with their surrogate keys. The row count is logged on commit and saved in the commit record."""
    tx.replace(STAGED_ORDERS, resolve_order_keys(source, customers, key_lookups))


def stage_orders_from_staged_members(tx: Transaction, source: Source) -> None:
    """Stage orders using the staged members, which must already be merged. They cover every source key, saving two source scans."""
    customers, *other_dimensions = read_pruned_dimensions(tx)
    key_lookups = [
        build_key_lookup(
            tx.read(staged_members(dimension)), members, dimension, all_known=True
        )
        for dimension, members in zip((CRAFTSMEN, PRODUCTS), other_dimensions)
    ]
    stage_orders(tx, source, customers, key_lookups)


def merge_staged_orders(tx: Transaction, null_safe: bool) -> None:
    """Upsert the staged orders. The creation date is part of the merge key, so other month partitions are unaffected."""
    staged = tx.stamped(tx.read(STAGED_ORDERS))
    months = tx.months_touched(F_ORDER, staged)
    facts = tx.read(F_ORDER, months)
    merged = merge(
        facts,
        staged,
        key=FACT_KEY,
        id_column="order_id",
        last_id=tx.last_id(F_ORDER),
        null_safe=null_safe,
    )
    tx.replace(F_ORDER, merged, months)


def append_new_orders(tx: Transaction) -> None:
    """Append the staged orders that are missing from the fact table, using null-safe key matching."""
    staged = tx.stamped(tx.read(STAGED_ORDERS))
    months = tx.months_touched(F_ORDER, staged)
    facts = tx.read(F_ORDER, months).where(build_range_filter(staged, "customer_id"))
    inserts = compute_inserts(
        facts,
        staged,
        key=FACT_KEY,
        id_column="order_id",
        last_id=tx.last_id(F_ORDER),
        null_safe=True,
    )
    tx.append(F_ORDER, inserts)


def read_with_actions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table with each row's merge action for this run and its ``previous_id`` (null if inserted)."""
    id_column, *other_columns = table.columns
    action = coalesce(
        when(
            col("load_dttm") == timestamp_literal(warehouse.run_time),
            col(ACTION_COLUMN),
        ),
        lit(KEPT),
    )
    previous_id = when(action != INSERTED, col(id_column))
    df = warehouse.read(table.plus(action="string"))
    return df.select(
        id_column,
        previous_id.alias("previous_id"),
        action.alias(ACTION_COLUMN),
        *other_columns,
    )
