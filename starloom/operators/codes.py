"""Compact encoding of wide keys to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, xxhash64

from starloom.session import measured


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns and their null flags."""
    return xxhash64(*key, *map(isnull, key))


def is_unique(rows: DataFrame, column: str) -> bool:
    return rows.groupBy(column).count().where("count > 1").isEmpty()


def encode_keys(
    keys: DataFrame, key: Sequence[str], name: str, *values: Column | str
) -> tuple[Column, DataFrame]:
    """Return an expression that uniquely encodes the distinct keys, and a materialised lookup of their values.

    Keys are hashed and checked for collisions, so comparing the encoded values is exact for these
    keys. If any two collide, the encoding falls back to a struct of the key columns.
    """
    lookup_df = measured(keys.select(key_hash(key).alias(name), *values))
    if is_unique(lookup_df, name):
        return key_hash(key), lookup_df
    return struct(*key), measured(keys.select(struct(*key).alias(name), *values))
