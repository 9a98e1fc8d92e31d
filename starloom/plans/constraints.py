"""Not-null, range and uniqueness constraints for the datamart. Parquet does not enforce them, so the jobs do."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_join, concat_ws, expr, transform

from starloom.sources.tables import DATAMART, NOT_NULL, REPORT_COLUMNS


class DuplicateKeyError(ValueError):
    """Raised when a unique key column contains duplicate values."""


def _constraint_rules(columns: Sequence[str]) -> Iterator[tuple[str, str, str]]:
    """Yield (column, violation type, SQL predicate that detects it) for the given report columns."""
    for name in (name for name in REPORT_COLUMNS if name in columns):
        if name in NOT_NULL[DATAMART.name]:
            yield name, "null", f"{name} IS NULL"
        if REPORT_COLUMNS[name].startswith("decimal"):
            yield name, "overflow", f"({name} IS NOT NULL AND try_cast({name} AS {REPORT_COLUMNS[name]}) IS NULL)"


def has_violations(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(predicate for _, _, predicate in _constraint_rules(columns))
    )


def violations(columns: Sequence[str]) -> Column:
    """Return an array with a (``column_name``, ``violation``) struct for each constraint the row violates."""
    violation_exprs = (
        f"IF({predicate}, named_struct('column_name', '{name}', 'violation', '{violation}'), NULL)"
        for name, violation, predicate in _constraint_rules(columns)
    )
    return array_compact(expr(f"array({', '.join(violation_exprs)})"))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with no constraint violations, cast to the datamart schema."""
    valid_df = reports.where(~has_violations(reports.columns))
    return valid_df.selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in REPORT_COLUMNS.items()
        )
    )


def filter_rejected_reports(reports: DataFrame) -> DataFrame:
    """The other reports, with a ``reason`` such as ``customer_email null, platform_money overflow``."""
    labels = transform(
        violations(reports.columns),
        lambda rule: concat_ws(" ", rule.column_name, rule.violation),
    )
    return reports.where(has_violations(reports.columns)).withColumn(
        "reason", array_join(labels, ", ")
    )


def require_unique(df: DataFrame, column: str) -> None:
    duplicate = df.groupBy(column).count().where("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{column} {duplicate[column]} occurs {duplicate['count']} times"
        )
