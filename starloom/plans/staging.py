"""Conform source orders to the fact table schema, and find orders whose keys cannot be resolved."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.keys import all_not_null
from starloom.operators.codes import encode_keys, is_unique, key_hash
from starloom.operators.joins import lookup_join
from starloom.operators.pruning import build_bloom_filter
from starloom.plans.members import (
    CRAFTSMEN,
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    get_min_id_per_key,
)
from starloom.session import is_broadcastable, measured, planned_size
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import FACT_KEY, SOURCE_CUSTOMERS, SOURCE_ORDERS


@dataclass(frozen=True)
class Source:
    """The two tables of an external source, linked by the source's own ``customer_id``."""

    orders: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, tables: Snapshot) -> "Source":
        return cls(*tables.read_all(SOURCE_ORDERS, SOURCE_CUSTOMERS))

    def rows_of(self, dimension: Dimension) -> DataFrame:
        """Return the source table that a dimension is loaded from."""
        return self.customers if dimension.source is SOURCE_CUSTOMERS else self.orders

    def customer_keys(self) -> DataFrame:
        """Return the distinct pairs of source customer id and natural key that contain no nulls."""
        columns = ["customer_id", *CUSTOMERS.key]
        return self.customers.where(all_not_null(columns)).select(*columns).distinct()

    def keyed_orders(self) -> DataFrame:
        """Return orders with no nulls in their three natural keys, one row per order and customer key."""
        return lookup_join(
            self.orders.where(has_complete_keys()), self.customer_keys(), "customer_id"
        )


def has_complete_keys() -> Column:
    """Return a predicate for source orders with no nulls in the customer id, craftsman key or product key."""
    return all_not_null(["customer_id", *CRAFTSMEN.key, *PRODUCTS.key])


def without_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def deduplicate_stored_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a stored table like ``without_repeats``, but shuffle only the candidate duplicates.

    A row with a unique hash has no duplicates. The remaining rows are compared on all columns.
    """
    if is_broadcastable(rows):
        return without_repeats(rows)
    hashed = rows.withColumn("_hash", key_hash(rows.columns))
    is_duplicate_candidate = build_bloom_filter(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    unique_rows = hashed.where(~is_duplicate_candidate).select(
        *rows.columns, lit(1).alias("copies")
    )
    return without_repeats(hashed.where(is_duplicate_candidate).drop("_hash")).union(
        unique_rows
    )


@dataclass(frozen=True)
class SurrogateKeyLookup:
    """Mapping from natural keys without nulls to a dimension's surrogate keys.

    Each key is encoded as a ``code``. Matched codes are in ``known`` with their ids; unmatched ones are in ``unknown``.
    """

    dimension: Dimension
    code: Column
    known: DataFrame
    unknown: DataFrame

    @property
    def code_column(self) -> str:
        return self.unknown.columns[0]


def build_key_lookup(
    rows: DataFrame, dim_df: DataFrame, dimension: Dimension, all_known: bool = False
) -> SurrogateKeyLookup:
    """Resolve each distinct natural key of a stored table once, so its rows can be shuffled without the key strings.

    Set ``all_known`` if every key exists in the dimension, as after a merge; encoding the dimension's keys is then enough.
    """
    key_columns = list(dimension.key)
    code_column = f"{dimension.name}_code"
    distinct_keys = (
        rows.select(*key_columns).where(all_not_null(key_columns)).distinct()
    )
    ids = get_min_id_per_key(dim_df, dimension)
    surrogate_key = col("lowest_id").alias(dimension.id_column)
    if is_broadcastable(rows, dim_df):
        code = struct(*key_columns)
        unmatched_keys = distinct_keys.join(dim_df, key_columns, "left_anti")
        return SurrogateKeyLookup(
            dimension,
            code,
            ids.select(code.alias(code_column), surrogate_key),
            unmatched_keys.select(code.alias(code_column)),
        )
    code, encoded_keys = encode_keys(
        ids if all_known else distinct_keys.join(ids, key_columns, "left"),
        key_columns,
        code_column,
        surrogate_key,
    )
    is_matched = isnotnull(dimension.id_column)
    return SurrogateKeyLookup(
        dimension,
        code,
        encoded_keys.where(is_matched),
        encoded_keys.where(~is_matched).select(code_column),
    )


def build_craftsman_product_lookups(
    orders: DataFrame, craftsmen: DataFrame, products: DataFrame
) -> list[SurrogateKeyLookup]:
    return [
        build_key_lookup(orders, craftsmen, CRAFTSMEN),
        build_key_lookup(orders, products, PRODUCTS),
    ]


def _with_key_codes(
    orders: DataFrame, lookups: Sequence[SurrogateKeyLookup]
) -> DataFrame:
    return orders.withColumns(
        {
            lookup.code_column: when(all_not_null(lookup.dimension.key), lookup.code)
            for lookup in lookups
        }
    )


def with_surrogate_keys(
    orders: DataFrame, lookups: Sequence[SurrogateKeyLookup]
) -> DataFrame:
    """Add surrogate keys and drop unmatched orders. Natural keys are shuffled only if selected downstream."""
    orders = _with_key_codes(orders, lookups)
    for lookup in lookups:
        orders = orders.join(lookup.known, lookup.code_column).drop(lookup.code_column)
    return orders


def _with_buyer_id(
    rows: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    buyer_ids = get_min_id_per_key(customers, CUSTOMERS).select(
        *CUSTOMERS.key, col("lowest_id").alias("buyer_id")
    )
    return lookup_join(rows, buyer_ids, CUSTOMERS.key, how)


def _map_customer_to_buyer_ids(source: Source, customers: DataFrame) -> DataFrame:
    """Map each source ``customer_id`` to every surrogate key (``buyer_id``) that its natural keys resolve to."""
    lookup = build_key_lookup(source.customers, customers, CUSTOMERS)
    buyer_ids = lookup.known.withColumnRenamed("customer_id", "buyer_id")
    matched_customers = _with_key_codes(
        source.customers.dropna(subset="customer_id"), [lookup]
    ).join(buyer_ids, lookup.code_column)
    return matched_customers.select("customer_id", "buyer_id").distinct()


def resolve_order_keys(
    source: Source, customers: DataFrame, lookups: Sequence[SurrogateKeyLookup]
) -> DataFrame:
    """Return the distinct source orders with surrogate keys, excluding orders with an unresolved key.

    Deduplication runs at the end, when a row has six narrow columns instead of twelve wide ones.
    The largest lookup is joined last, so that any shuffle it causes also co-locates the duplicates.
    """
    customer_id_map = _map_customer_to_buyer_ids(source, customers)
    if not is_broadcastable(source.orders):
        customer_id_map = measured(customer_id_map)
    *smaller_lookups, largest_lookup = sorted(
        lookups, key=lambda lookup: planned_size(lookup.known)
    )
    orders = with_surrogate_keys(
        _with_key_codes(source.orders.where(has_complete_keys()), [largest_lookup]),
        smaller_lookups,
    )
    orders = orders.join(customer_id_map, "customer_id").withColumn(
        "customer_id", col("buyer_id")
    )
    orders = orders.join(largest_lookup.known, largest_lookup.code_column)
    if is_broadcastable(largest_lookup.known) or not is_unique(
        largest_lookup.known, largest_lookup.dimension.id_column
    ):
        return orders.select(*FACT_KEY).distinct()
    return (
        orders.select(*FACT_KEY, largest_lookup.code_column)
        .distinct()
        .select(*FACT_KEY)
    )


def find_invalid_customers(source: Source) -> DataFrame:
    """Return customer ids referenced by orders that have no complete natural key, with the reason in ``fault``.

    There are usually few of them, in which case they can be joined without shuffling the wide order rows.
    """
    key_status = source.customers.groupBy("customer_id").agg(
        bool_or(all_not_null(CUSTOMERS.key)).alias("has_key")
    )
    referenced_customers = (
        source.orders.select("customer_id")
        .distinct()
        .join(key_status, "customer_id", "left")
    )
    reason = when(isnull("has_key"), "unknown_customer").when(
        ~col("has_key"), "incomplete_customer_key"
    )
    return measured(
        referenced_customers.select("customer_id", reason.alias("fault")).dropna()
    )


def with_rejection_reason(orders: DataFrame, invalid_customers: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each source order's first failed key check, or null if its keys are complete."""
    reason = coalesce(
        when(isnull("customer_id"), "no_customer_id"),
        "fault",
        when(~all_not_null(CRAFTSMEN.key), "incomplete_craftsman_key"),
        when(~all_not_null(PRODUCTS.key), "incomplete_product_key"),
    )
    return orders.join(invalid_customers, "customer_id", "left").select(
        *orders.columns, reason.alias("reason")
    )


def find_incomplete_key_orders(source: Source) -> DataFrame:
    """Return distinct orders whose incomplete keys no load can resolve, with ``reason`` and ``copies``."""
    return without_repeats(
        with_rejection_reason(source.orders, find_invalid_customers(source)).where(
            isnotnull("reason")
        )
    )


def _find_unresolved_candidates(
    source: Source,
    unmatched_customer_ids: DataFrame,
    lookups: Sequence[SurrogateKeyLookup],
) -> DataFrame:
    """Return a superset of the orders with an unmatched key, naming the first failed lookup in ``missing_maker``.

    On large inputs, a Bloom filter drops almost all other orders at scan time. The rest are joined only
    to the unmatched keys, which are usually few enough to broadcast.
    """
    orders = _with_key_codes(source.orders, lookups)
    unmatched_codes = [lookup.unknown for lookup in lookups]
    if not is_broadcastable(source.orders):
        unmatched_codes = list(map(measured, unmatched_codes))
        orders = orders.where(
            ~has_complete_keys()
            | build_bloom_filter(unmatched_customer_ids, *unmatched_codes)
        )
    missing_dimension_exprs = []
    for lookup, codes in zip(lookups, unmatched_codes):
        flag = f"unknown_{lookup.dimension.name}"
        orders = orders.join(
            codes.withColumn(flag, lit(True)), lookup.code_column, "left"
        )
        missing_dimension_exprs.append(
            when(isnull(lookup.code_column) | col(flag), lookup.dimension.name)
        )
    return orders.select(
        *source.orders.columns,
        coalesce(*missing_dimension_exprs).alias("missing_maker"),
    )


def find_unresolved_orders(
    source: Source,
    customers: DataFrame,
    craftsmen: DataFrame,
    products: DataFrame,
    lookups: Sequence[SurrogateKeyLookup] | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = without_repeats,
) -> DataFrame:
    """Return the orders that ``resolve_order_keys`` excludes: those with an incomplete or unmatched key.

    Pass ``lookups`` to reuse an existing ``build_craftsman_product_lookups`` result for this source.
    """
    matched_customer_ids = (
        source.customers.join(customers, list(CUSTOMERS.key), "left_semi")
        .select("customer_id")
        .distinct()
    )
    unmatched_customer_ids = measured(
        source.orders.select("customer_id")
        .distinct()
        .join(matched_customer_ids, "customer_id", "left_anti")
    )
    orders = _find_unresolved_candidates(
        source,
        unmatched_customer_ids,
        lookups or build_craftsman_product_lookups(source.orders, craftsmen, products),
    )
    orders = with_rejection_reason(orders, find_invalid_customers(source))
    orders = orders.join(
        unmatched_customer_ids.withColumn("missing_buyer", lit(CUSTOMERS.name)),
        "customer_id",
        "left",
    )
    reason = coalesce(
        "reason",
        concat(coalesce("missing_buyer", "missing_maker"), lit("_not_in_warehouse")),
    )
    return deduplicate(
        orders.select(*source.orders.columns, reason.alias("reason")).where(
            isnotnull("reason")
        )
    )


def find_pending_orders(
    source: Source, customers: DataFrame, lookups: Sequence[SurrogateKeyLookup]
) -> DataFrame:
    """Return orders with no match in a dimension (named in ``waited_for``), one row per order and customer key.

    The rows include all three natural keys, so they can be retried once the source is no longer available.
    """
    customer_keys = source.customers.select("customer_id", *CUSTOMERS.key).distinct()
    customer_keys = measured(_with_buyer_id(customer_keys, customers, "left"))
    referenced_customers = (
        source.orders.select("customer_id")
        .distinct()
        .join(customer_keys, "customer_id", "left")
    )
    orders = _find_unresolved_candidates(
        source,
        referenced_customers.where(isnull("buyer_id")).select("customer_id"),
        lookups,
    )
    orders = orders.join(customer_keys, "customer_id", "left").withColumnRenamed(
        "customer_id", "source_customer_id"
    )
    missing_dimension = when(isnull("buyer_id"), CUSTOMERS.name).otherwise(
        col("missing_maker")
    )
    return orders.withColumn("waited_for", missing_dimension).where(
        isnotnull("waited_for")
    )
