"""Compare a job's result with its reference SQL, run by DuckDB on the same input files."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.definitions import load_job_sql, load_shared_sql
from starloom.sources.tables import INPUT_TABLES

_TABLE_BY_ID_COLUMN = {"id": "customer_report_datamart", "order_id": "f_order"} | {
    f"{dimension}_id": f"d_{dimension}"
    for dimension in ("customer", "craftsman", "product")
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / table.file_name
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute(f"SELECT {', '.join(columns)} FROM {table}")
        .fetchall()
    )


def query_joined_orders(data_dir: str, columns: str, condition: str) -> list[tuple]:
    """Select ``columns`` from fact rows that join to all three dimensions and satisfy ``condition``."""
    return (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT {columns} FROM ({load_shared_sql('orders')}) WHERE {condition}"
        )
        .fetchall()
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_multiset(rows: list[dict], columns: list[str]) -> Counter:
    def normalize(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)


def _mask_new_ids(rows: list[dict], id_column: str, existing_ids: set[int]) -> None:
    """Set new IDs to null in place. Any assignment is valid if the IDs are unique and above the existing ones."""
    assert len({row[id_column] for row in rows}) == len(rows)
    max_existing_id = max(existing_ids, default=0)
    for row in rows:
        assert row[id_column] is not None
        if row[id_column] > max_existing_id:
            row[id_column] = None


def assert_matches_reference(
    job: Callable, result: DataFrame, data_dir: str | Path
) -> int:
    """Assert that ``result`` matches the reference SQL output, ignoring row order, and return the row count."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(load_job_sql(job)).to_arrow_table()
    assert sorted(result.columns) == sorted(expected.column_names)
    actual, first_column = result.toArrow().to_pylist(), result.columns[0]
    if first_column in _TABLE_BY_ID_COLUMN and expected[first_column].null_count:
        is_rebuild = job.__name__.startswith("rebuild_")
        existing_ids = (
            []
            if is_rebuild
            else connection.sql(
                f"SELECT {first_column} FROM {_TABLE_BY_ID_COLUMN[first_column]}"
            ).fetchall()
        )
        _mask_new_ids(
            actual, first_column, {existing_id for (existing_id,) in existing_ids}
        )
    if "released" in result.columns:
        assert all((row["order_id"] is not None) == row["released"] for row in actual)
        actual = [row | {"order_id": None} for row in actual]
    actual_counts = _to_multiset(actual, result.columns)
    expected_counts = _to_multiset(expected.to_pylist(), result.columns)
    surplus = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"
    return len(actual)
