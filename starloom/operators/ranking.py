"""Rankings and running totals that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    max_by,
    row_number,
    spark_partition_id,
)

from starloom.session import checkpoint


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    keep: int = 1,
) -> DataFrame:
    """Return the first ``keep`` rows of each group, with their row number in ``position``.

    For a small ``keep``, Spark applies the limit in every task before the shuffle, so a skewed group
    shuffles at most ``keep`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= keep)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Repartition into ordered ranges of similar size and add the partition id as ``_slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable downstream.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


@dataclass(frozen=True)
class RunningTotals:
    rows: DataFrame
    grand_totals: dict[str, int | Decimal]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> RunningTotals:
    """Add a running total for each named integer or decimal amount. ``order_by`` must define a total order.

    Rows are range-partitioned, and each partition is offset by the sum of the preceding partitions.
    Only these sums, one row per shuffle partition, are collected and broadcast.
    """
    partitioned = _range_partition(df, order_by)
    sums_df = partitioned.groupBy("_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    partition_sums = sorted(sums_df.collect())
    with localcontext(prec=38):
        prefix_sums = {
            name: list(accumulate((row[name] for row in partition_sums), initial=0))
            for name in amounts
        }

    offsets = {
        f"_{name}": pa.array(map(str, prefix_sums[name][:-1]), pa.string())
        for name in amounts
    }
    offsets["_slice"] = pa.array([row["_slice"] for row in partition_sums], pa.int32())
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = partitioned.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "_slice"
    ).select(
        *df.columns,
        *(
            (
                col(f"_{name}").cast(sums_df.schema[name].dataType)
                + F.sum(amount).over(window)
            ).alias(name)
            for name, amount in amounts.items()
        ),
    )
    return RunningTotals(totals_df, {name: prefix_sums[name][-1] for name in amounts})


def add_row_number_and_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``position`` (``row_number``) and ``previous_<column>`` (``lag``) columns for groups of any size.

    A large group spans several range partitions. Each is numbered independently, then adjusted with the
    row count and last values of the preceding partitions, so the only window over a whole group has one
    row per partition. The grouping columns must not be null.
    """
    partition_key = [*group_by, "_slice"]
    local_window = Window.partitionBy(*partition_key).orderBy(*order_by)
    numbered = _range_partition(df, [*group_by, *order_by]).withColumns(
        {"_row": row_number().over(local_window)}
        | {f"_lag_{name}": lag(name).over(local_window) for name in previous}
    )
    partition_stats = numbered.groupBy(*partition_key).agg(
        F.max("_row").alias("_rows"), *(max_by(n, "_row").alias(n) for n in previous)
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    offsets = partition_stats.select(
        *partition_key,
        (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
        *(lag(name).over(group_window).alias(f"_handed_{name}") for name in previous),
    )
    return numbered.join(offsets, partition_key).select(
        *df.columns,
        (col("_rows_before") + col("_row")).alias("position"),
        *(
            expr(f"IF(_row = 1, _handed_{name}, _lag_{name}) AS previous_{name}")
            for name in previous
        ),
    )
