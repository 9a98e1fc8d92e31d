"""Joins that handle skewed keys.

Every explicit broadcast is bounded by a row count check or a fixed row limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.functions.keys import all_of, all_not_null
from starloom.session import (
    get_broadcast_threshold,
    measured,
    get_shuffle_partitions,
    materialize_with_metrics,
)

# Salt at most this many of the most frequent keys. Keys beyond the limit each hold at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500
# Broadcasting this many 64-bit ids takes about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, which would prevent that, so it is rebalanced first.
    """
    return rows.join(
        lookup_df.hint("rebalance"),
        on if isinstance(on, str | Column) else list(on),
        how,
    )


def _compute_salt_counts(key_counts: DataFrame) -> DataFrame:
    """Return the salt count for up to ``MAX_HOT_KEYS`` of the largest (key hash, row count) pairs."""
    hot_keys = (
        key_counts.toDF("_hot", "rows")
        .where(col("rows") > ROWS_PER_SALT)
        .orderBy(desc("rows"), "_hot")
    )
    num_salts = least(
        ceil(col("rows") / ROWS_PER_SALT),
        lit(8 * get_shuffle_partitions(key_counts.sparkSession)),
    )
    return broadcast(
        hot_keys.limit(MAX_HOT_KEYS).select("_hot", num_salts.alias("_salts"))
    )


def split_hot_keys(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a materialised DataFrame into (rows with hot keys, remaining rows)."""
    hot_keys = _compute_salt_counts(
        rows.groupBy(*key).count().select(xxhash64(*key), "count")
    )
    hot_keys = broadcast(measured(hot_keys))
    is_hot = xxhash64(*key) == col("_hot")
    return rows.join(hot_keys, is_hot, "left_semi"), rows.join(
        hot_keys, is_hot, "left_anti"
    )


def _with_salt(
    rows: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame,
    spread_by: str | None = None,
) -> DataFrame:
    """Add a ``_salt`` column by hashing ``spread_by``, or replicate each row once per salt if it is not given."""
    num_salts = coalesce("_salts", lit(1))
    salt = (
        pmod(xxhash64(spread_by), num_salts)
        if spread_by
        else explode(sequence(lit(0), num_salts - 1))
    )
    return rows.join(hot_keys, xxhash64(*key) == col("_hot"), "left").select(
        *rows.columns, salt.alias("_salt")
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join``, but salt hot keys explicitly, based on row count rather than compressed size.

    ``lookup_df`` has one row per key, and its ``size`` column holds that key's row count in ``rows``. Lookup
    rows for hot keys are replicated once per salt, and ``rows`` is salted by hashing its ``spread_by`` column.
    """
    hot_keys = _compute_salt_counts(lookup_df.select(xxhash64(*key), size))
    return (
        _with_salt(rows, key, hot_keys, spread_by)
        .join(_with_salt(lookup_df, key, hot_keys), [*key, "_salt"], how)
        .drop("_salt")
    )


def filter_by_ids(
    rows: DataFrame, row_id: Column, ids: DataFrame, how: str
) -> DataFrame:
    """Filter wide rows with a semi or anti join against a single-column DataFrame of 64-bit ids.

    The ids are counted first and broadcast if there are few enough, which avoids shuffling the rows.
    """
    distinct_ids, metrics = materialize_with_metrics(
        ids.toDF("id").distinct(), ids=count("*")
    )
    should_broadcast = (
        metrics["ids"] <= MAX_BROADCAST_IDS
        and get_broadcast_threshold(ids.sparkSession) >= 0
    )
    return rows.join(
        broadcast(distinct_ids) if should_broadcast else distinct_ids,
        row_id == distinct_ids["id"],
        how,
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Either side may be skewed."""
    return lookup_join(rows, other.select(*key).distinct(), key, "left_semi")


def prefix_columns(rows: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(*(f"{name} AS {prefix}{name}" for name in columns))


def key_join_condition(
    key: Sequence[str], prefix: str, null_safe: bool = False
) -> Column:
    """Build an equi-join condition between the key columns and their ``prefix_columns`` counterparts."""
    equal = equal_null if null_safe else lambda left, right: col(left) == col(right)
    return all_of(equal(name, prefix + name) for name in key)


def salt_frequent_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both inputs, detecting hot keys from a 1% sample of the table's ids.

    Batch rows with a hot key are replicated once per salt and flagged as ``_frequent``. The flag shows that
    the key exists in the table even if a particular salt matches no row.
    """
    sample = table.where(xxhash64(id_column, lit(1)) % 100 == 0)
    key_counts = sample.groupBy(*key).agg((count("*") * 100).alias("_rows"))
    top_keys = (
        key_counts.where(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(prefix_columns(top_keys, "hot_", top_keys.columns))
    is_hot = key_join_condition(key, "hot_", null_safe=True)
    desired_salts = coalesce(ceil(col("hot__rows") / ROWS_PER_SALT), lit(1))
    num_salts = least(
        desired_salts, lit(8 * get_shuffle_partitions(table.sparkSession))
    )
    table_salt = pmod(xxhash64(id_column), num_salts)
    batch_salt = explode(sequence(lit(0), num_salts - 1))
    is_frequent = isnotnull("hot__rows").alias("_frequent")
    return (
        table.join(hot_keys, is_hot, "left").select(
            *table.columns, table_salt.alias("_salt")
        ),
        batch.join(hot_keys, is_hot, "left").select(
            *batch.columns, is_frequent, batch_salt.alias("_salt")
        ),
    )


def anti_join(
    batch: DataFrame, table: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the batch rows whose key is not in the table. Matchable keys must be unique within the batch.

    A plain anti join would shuffle the whole table for even the smallest batch. Filtering the table
    to the batch's keys first needs only a scan, and the matching keys are then deduplicated.
    """
    batch_keys = prefix_columns(batch, "other_", key)
    existing_keys = prefix_columns(
        table.join(
            batch_keys, key_join_condition(key, "other_", null_safe), "left_semi"
        ),
        "other_",
        key,
    )
    existing_keys = existing_keys.distinct()
    condition = key_join_condition(key, "other_", null_safe)
    if null_safe:
        return batch.join(existing_keys, condition, "left_anti")
    # Keys containing nulls never match and can be heavily skewed, so they bypass the join.
    return (
        batch.where(all_not_null(key))
        .join(existing_keys, condition, "left_anti")
        .unionByName(batch.where(~all_not_null(key)))
    )
