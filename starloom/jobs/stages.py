"""Run the refresh as a scheduler would, in six separately committed steps."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.jobs.merges import merge_dimension
from starloom.jobs.refresh import (
    CHANGED_REPORTS,
    DELTA,
    NEW_REPORTS,
    STAGES,
    log_delta,
    publish_stages,
)
from starloom.plans.members import CUSTOMERS
from starloom.sources.tables import DRAFT_REPORT_COLUMNS, LOAD_DATES, Table
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

REFRESHED_CUSTOMERS = Table(
    "stage_refreshed_customers",
    {
        "run": "int",
        "customer_id": "bigint",
        "known": "boolean",
        **{
            name: DRAFT_REPORT_COLUMNS[name]
            for name in ("report_period", "count_order", "customer_money")
        },
        "logged_date": "date",
    },
)


def _finish_run(tx: Transaction, run: int) -> None:
    """Log the load date and save the run's key metrics, since the next run overwrites the staging tables."""
    log_delta(tx)
    new_reports = tx.read(NEW_REPORTS).withColumn("known", lit(False))
    changed_reports = tx.read(CHANGED_REPORTS).withColumn("known", lit(True))
    logged_date = tx.written(LOAD_DATES).select("load_dttm").scalar()
    write = tx.replace if run == 1 else tx.append
    write(
        REFRESHED_CUSTOMERS,
        new_reports.union(changed_reports).withColumns(
            {"run": lit(run), "logged_date": logged_date}
        ),
    )


def refresh_by_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Simulate a load arriving during a multi-step refresh to show that the next refresh picks it up.

    Source customers are merged right after the first refresh stages its delta. Returns key metrics for
    every customer in either delta, along with the load date each refresh logged. A restart with the
    same run time resumes after the last completed step.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    for run in (1, 2):
        for stage, build_stage in STAGES.items():
            warehouse.run_once(f"refresh {run}: {stage.name}", build_stage)
            if run == 1 and stage is DELTA:
                warehouse.run_once(
                    "refresh 1: late load",
                    partial(merge_dimension, dimension=CUSTOMERS),
                )
        warehouse.run_once(f"refresh {run}: publish", publish_stages)
        warehouse.run_once(f"refresh {run}: load date", partial(_finish_run, run=run))
    return warehouse.read(REFRESHED_CUSTOMERS)
