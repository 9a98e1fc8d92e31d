"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once. Spark would otherwise re-evaluate it at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array copies it, so a plain fold would be quadratic. This Hillis-Steele scan instead
    makes log n passes, combining each element with an earlier one at an offset that doubles every pass.
    """

    def apply_pass(acc: Column, exponent: Column) -> Column:
        offset = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, apply_pass
        )

    return let(values, scan_array)


def in_fold(row_id: Column | str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    row_id = col(row_id) if isinstance(row_id, str) else row_id
    return (crc32(row_id.cast("string")) % folds).eqNullSafe(fold)
