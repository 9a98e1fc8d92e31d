"""Steps for publishing reports to the datamart and recording load dates in its load log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.operators.ids import with_new_ids
from starloom.operators.merge import ACTION_COLUMN, INSERTED, get_changed_rows, merge
from starloom.plans.constraints import (
    filter_valid_reports,
    filter_rejected_reports,
    require_unique,
)
from starloom.plans.delta import latest_load_time
from starloom.sources.tables import (
    DATAMART,
    DRAFT_REPORT_COLUMNS,
    LOAD_DATES,
    LOAD_TIME_COLUMNS,
    REPORT_COLUMNS,
    Table,
)
from starloom.sources.transaction import Transaction

BY_CUSTOMER = ("customer_id",)
BY_CUSTOMER_AND_PERIOD = ("customer_id", "report_period")

QUARANTINED_REPORTS = Table(
    "quarantine_reports",
    {**DRAFT_REPORT_COLUMNS, "reason": "string", **LOAD_TIME_COLUMNS},
)


def _quarantine_invalid_reports(tx: Transaction, reports: DataFrame) -> DataFrame:
    """Quarantine reports that violate the datamart's constraints and return the rest cast to its schema."""
    tx.append(QUARANTINED_REPORTS, tx.stamped(filter_rejected_reports(reports)))
    return filter_valid_reports(reports)


def compute_report_changes(
    tx: Transaction, target: DataFrame, reports: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge valid reports into ``target`` on ``key`` and return only the updated and inserted rows.

    Inserted rows get new IDs. Invalid reports are quarantined.
    """
    value_columns = [name for name in REPORT_COLUMNS if name not in key]
    valid_reports = _quarantine_invalid_reports(tx, reports)
    last_id = tx.last_id(DATAMART)
    return get_changed_rows(
        merge(
            target,
            valid_reports,
            key=key,
            id_column="id",
            last_id=last_id,
            unless_equal=value_columns,
        )
    )


def publish_reports(tx: Transaction, reports: DataFrame, key: Sequence[str]) -> None:
    """Upsert each valid report, updating all datamart rows that match its key or inserting it with a new ID.

    Only changed rows are written, as most months of a recomputed customer are unchanged.
    """
    target = tx.read(DATAMART)
    tx.upsert(DATAMART, compute_report_changes(tx, target, reports, key))
    validate_written_ids(tx, target)


def validate_written_ids(tx: Transaction, target: DataFrame) -> None:
    """Fail the job before it commits if any ID it wrote is not unique."""
    written = tx.written(DATAMART.plus(action="string"))
    overwritten_ids = target.select("id").join(written, "id", "left_semi")
    require_unique(
        overwritten_ids.union(
            written.where(col(ACTION_COLUMN) == INSERTED).select("id")
        ),
        "id",
    )


def replace_reports(
    tx: Transaction, reports: DataFrame, periods: Sequence[str] | None = None
) -> None:
    """Overwrite the datamart, or only the given periods, with the valid reports, assigning new IDs."""
    tx.replace(
        DATAMART,
        with_new_ids(
            _quarantine_invalid_reports(tx, reports), "id", tx.last_id(DATAMART)
        ),
        periods,
    )
    require_unique(tx.read(DATAMART, periods), "id")


def build_load_log_row(
    tx: Transaction, rows: DataFrame, load_time_columns: Sequence[str]
) -> DataFrame:
    """Build a load log row with a new ID and the latest load date in ``rows``, or the run date if empty."""
    load_date = latest_load_time(load_time_columns, tx.run_time).cast("date")
    return rows.agg(
        lit(tx.last_id(LOAD_DATES) + 1).alias("id"), load_date.alias("load_dttm")
    )


def log_load_date(
    tx: Transaction, rows: DataFrame, load_time_columns: Sequence[str]
) -> None:
    tx.append(LOAD_DATES, build_load_log_row(tx, rows, load_time_columns))
