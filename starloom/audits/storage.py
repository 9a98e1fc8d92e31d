"""Integrity checks and ad hoc queries on the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import FOREIGN_KEYS, INPUT_TABLES, NOT_NULL, Table
from starloom.sources.warehouse import Warehouse


def run_sql(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, query: str
) -> DataFrame:
    """Run a Spark SQL query against the current tables, including staging and quarantine tables."""
    Warehouse(spark, input_dir, output_dir).create_views()
    return spark.sql(query)


def _build_finding(
    table: Table, column: str, rule: str, violation_count: Column
) -> Column:
    labels = {"table_name": table.name, "column_name": column, "rule": rule}
    return struct(
        *(lit(value).alias(name) for name, value in labels.items()),
        zeroifnull(violation_count).alias("violations")
    )


def _check_not_null(snapshot: Snapshot, table: Table) -> DataFrame:
    findings = [
        _build_finding(table, name, "not_null", count_if(isnull(name)))
        for name in NOT_NULL[table.name]
    ]
    return (
        snapshot.read(table)
        .agg(array(*findings).alias("findings"))
        .select(explode("findings").alias("finding"))
    )


def _check_unique(snapshot: Snapshot, table: Table) -> DataFrame:
    key_counts = (
        snapshot.read(table).select(*table.key).dropna().groupBy(*table.key).count()
    )
    return key_counts.agg(
        _build_finding(table, table.key[0], "unique", F.sum(col("count") - 1))
    )


def _check_foreign_key(
    snapshot: Snapshot, parent: Table, child: Table, column: str
) -> DataFrame:
    reference_counts = (
        snapshot.read(child)
        .select(col(column).alias(parent.key[0]))
        .dropna()
        .groupBy(*parent.key)
        .count()
    )
    orphan_keys = reference_counts.join(
        snapshot.read(parent), list(parent.key), "left_anti"
    )
    return orphan_keys.agg(_build_finding(child, column, "foreign_key", F.sum("count")))


def stored_constraint_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each not-null, unique and foreign key constraint in the star schema, datamart and load log.

    Parquet enforces none of these. The jobs rely on the not-null and unique constraints, so run this
    check after tables have been imported or modified externally.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    checks = []
    for table in (table for table in INPUT_TABLES if table.key):
        checks += [_check_not_null(warehouse, table), _check_unique(warehouse, table)]
        checks += [
            _check_foreign_key(warehouse, table, child, column)
            for child, column in FOREIGN_KEYS.get(table.name, [])
        ]
    return reduce(DataFrame.union, checks).select("finding.*")
