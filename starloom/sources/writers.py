"""Write a DataFrame to a new Parquet directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from starloom.functions.calendar import UNDATED
from starloom.operators.merge import ACTION_COLUMN, INSERTED, UPDATED
from starloom.session import ZSTD_WRITE_OPTIONS
from starloom.sources.files import Folder
from starloom.sources.tables import Table


@dataclass(frozen=True)
class WriteResult:
    folders: list[str]
    counts: dict[str, int]
    last_id: int | None


def month_partition_column(table: Table) -> Column:
    return coalesce(expr(table.month), lit(UNDATED))


def parse_partition_month(folder: str) -> str:
    return folder.partition("/month=")[2]


def write_rows(df: DataFrame, table: Table, output: Folder, folder: str) -> WriteResult:
    """Write the table's columns with their declared types, collecting row counts as observed metrics.

    A merge's ``action`` column is also stored, as an audit trail of what the load did to each row.
    """
    columns = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    metrics = [count("*").alias("rows")]
    if ACTION_COLUMN in df.columns:
        columns.append(ACTION_COLUMN)
        metrics += [
            count_if(col(ACTION_COLUMN) == action).alias(action)
            for action in (INSERTED, UPDATED)
        ]
    if table.key:
        metrics.append(F.max(table.key[0]).alias("last_id"))

    df = df.selectExpr(*columns)
    if table.repetitive:
        df = df.sortWithinPartitions(*table.repetitive)
    partition_cols = ["month"] if table.month else []
    if partition_cols:
        # Rebalance to coalesce a small month into one file and split a large one across many tasks.
        df = df.withColumn("month", month_partition_column(table)).hint(
            "rebalance", "month"
        )
    observation = Observation()
    df = df.observe(observation, *metrics)
    if table.cluster:
        df = df.sortWithinPartitions(*partition_cols, table.cluster)
    df.write.options(**ZSTD_WRITE_OPTIONS).partitionBy(*partition_cols).parquet(
        output / folder
    )

    counts = dict(observation.get)
    last_id = counts.pop("last_id", None)
    folders = (
        [f"{folder}/{name}" for name in output.matches(f"{folder}/month=*")]
        if partition_cols
        else [folder]
    )
    return WriteResult(folders if counts["rows"] else [], counts, last_id)
