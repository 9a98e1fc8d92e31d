"""Upsert as a DataFrame transformation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starloom.functions.keys import all_of, all_not_null
from starloom.operators.ids import with_new_ids
from starloom.operators.joins import (
    prefix_columns,
    salt_frequent_keys,
    key_join_condition,
    anti_join,
)
from starloom.operators.pruning import build_bloom_filter
from starloom.session import is_broadcastable, planned_size

ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# A Bloom filter on the target keys is worth building once the source exceeds this multiple of their size.
_PREFILTER_RATIO = 4


def _prepare_inserts(
    rows: DataFrame, columns: Sequence[str], id_column: str, last_id: int
) -> DataFrame:
    return with_new_ids(rows, id_column, last_id).select(
        *columns, lit(INSERTED).alias(ACTION_COLUMN)
    )


def compute_inserts(
    target: DataFrame,
    source: DataFrame,
    *,
    key: Sequence[str],
    id_column: str,
    last_id: int,
    null_safe: bool = False,
) -> DataFrame:
    """Return the source rows missing from the target, with the target's columns and new ids."""
    source_rows = source.select(*(name for name in target.columns if name != id_column))
    _, inserts = _match_source_to_target(
        target.select(id_column, *key), source_rows, key, id_column, null_safe
    )
    return _prepare_inserts(inserts, target.columns, id_column, last_id)


def _should_prefilter(source: DataFrame, keys: DataFrame) -> bool:
    """Return True if the source is large enough to prefilter and the key types match, as hashes depend on type."""
    types_match = source.select(*keys.columns).dtypes == keys.dtypes
    return types_match and planned_size(source) > _PREFILTER_RATIO * planned_size(keys)


def _match_source_to_target(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    id_column: str,
    null_safe: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return (target rows with ``new_`` source columns and a ``_matched`` flag, unmatched source rows).

    A small source is broadcast. Otherwise each side is shuffled once and salted on the target's hot
    keys, since Spark cannot split skewed partitions in a full outer join. A source much larger than
    the target is prefiltered with a Bloom filter so that only possible matches enter the join.
    """
    if is_broadcastable(source):
        incoming = prefix_columns(source, "new_", source.columns).withColumn(
            "_matched", lit(True)
        )
        joined = target.join(
            incoming, key_join_condition(key, "new_", null_safe), "left"
        )
        return joined, anti_join(source, target, key, null_safe)
    is_matchable = lit(True) if null_safe else all_not_null(key)
    if _should_prefilter(source, target.select(*key)):
        is_matchable &= build_bloom_filter(target.select(*key))
    salted_target, salted_source = salt_frequent_keys(
        target, source.where(is_matchable), key, id_column
    )
    incoming = prefix_columns(salted_source, "new_", salted_source.columns)
    condition = key_join_condition([*key, "_salt"], "new_", null_safe=True)
    # Both joins read every row and column of both sides so that Spark can reuse the shuffle exchanges.
    joined = salted_target.join(incoming, condition, "left").withColumn(
        "_matched", when(isnotnull("new__frequent"), True)
    )
    is_unmatched = all_of(map(isnull, salted_target.columns)) & ~col(
        "new__frequent"
    ).eqNullSafe(True)
    inserts = salted_target.join(incoming, condition, "full").where(is_unmatched)
    inserts = inserts.select(
        *(col(f"new_{name}").alias(name) for name in source.columns)
    )
    return joined, inserts.union(source.where(~is_matchable))


def merge(
    target: DataFrame,
    source: DataFrame,
    *,
    key: Sequence[str],
    id_column: str,
    last_id: int,
    null_safe: bool = False,
    unless_equal: Sequence[str] = (),
) -> DataFrame:
    """Upsert the source into the target and return all rows, with each row's outcome in an ``action`` column.

    The source must have every target column except the id, and its matchable keys must be unique. Source
    values, including nulls, overwrite all matching target rows. With ``unless_equal``, only rows that differ
    in one of those columns are updated. Keys containing nulls never match unless ``null_safe`` is set.
    """
    value_columns = [
        name for name in target.columns if name != id_column and name not in key
    ]
    source_rows = source.select(*(name for name in target.columns if name != id_column))
    joined, inserts = _match_source_to_target(
        target if null_safe else target.where(all_not_null(key)),
        source_rows,
        key,
        id_column,
        null_safe,
    )
    should_update = isnotnull("_matched")
    if unless_equal:
        should_update &= ~key_join_condition(unless_equal, "new_", null_safe=True)

    existing_rows = joined.select(
        *(
            (
                when(should_update, col(f"new_{name}")).otherwise(col(name)).alias(name)
                if name in value_columns
                else name
            )
            for name in target.columns
        ),
        when(should_update, UPDATED).otherwise(KEPT).alias(ACTION_COLUMN),
    )
    if not null_safe:
        # Keys containing nulls never match and can be heavily skewed, so they bypass the join.
        existing_rows = existing_rows.union(
            target.where(~all_not_null(key)).select("*", lit(KEPT))
        )
    return existing_rows.unionByName(
        _prepare_inserts(inserts, target.columns, id_column, last_id)
    )


def get_changed_rows(merged: DataFrame) -> DataFrame:
    """Return the rows that a merge inserted or updated."""
    return merged.where(col(ACTION_COLUMN) != KEPT)
