"""Tests for rerunning jobs and running jobs in sequence against the same output folder."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from starloom.catalog import BATCH_JOBS, JOBS, STREAMS
from starloom.jobs import refresh
from starloom.jobs.erasure import erase_dormant_customers
from starloom.jobs.maintenance import compact_repeated_orders
from starloom.jobs.merges import (
    merge_customers,
    merge_orders,
    merge_orders_null_safe,
    unresolved_source_orders,
)
from starloom.jobs.onboarding import onboard_changes
from starloom.jobs.replay import replay_load_history
from starloom.jobs.retries import (
    WAITING_ORDERS,
    release_waiting_orders,
    retry_quarantined_orders,
)
from starloom.sources import warehouse as warehouse_module
from starloom.sources.tables import DATAMART, F_ORDER, LOAD_DATES, REPORT_COLUMNS
from starloom.sources.warehouse import Warehouse
from tests.builders import (
    FRESH,
    RUN_TIME,
    customer,
    make_order,
    make_report,
    make_minimal_star,
    make_source_order,
    write_file,
    write_tables,
)
from tests.comparing import rows_of
from tests.stopping import Stopped, stopped_at
from tests.test_worked_example import EXAMPLE_TABLES

WRITE_JOB_NAMES = [
    job.__name__
    for job in (*BATCH_JOBS, *STREAMS)
    if "table" not in inspect.signature(job).parameters
]
DOWNSTREAM_STEPS = (
    refresh.changed_known_customers,
    refresh.new_customer_report,
    refresh.changed_customer_report,
    refresh.publish_datamart,
    refresh.advance_load_date,
)


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reruns")
    input_dir = write_tables(base_dir / "input", **EXAMPLE_TABLES)

    def run_and_snapshot(name: str) -> dict:
        job, output = JOBS[name], str(base_dir / name)
        result_df = job(
            spark,
            input_dir,
            output,
            *[RUN_TIME] * ("run_time" in inspect.signature(job).parameters),
        )
        warehouse = Warehouse(spark, input_dir, output)
        written_tables = (
            table
            for table in warehouse.commit.tables.values()
            if not table.name.startswith("stage_")
        )
        return {"result": rows_of(result_df)} | {
            table.name: rows_of(warehouse.read(table)) for table in written_tables
        }

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reruns" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: (run_and_snapshot(job), run_and_snapshot(job)), name
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", WRITE_JOB_NAMES)
def test_rerun_with_same_arguments_is_idempotent(reruns, name):
    first_snapshot, second_snapshot = reruns[name].result()
    assert first_snapshot == second_snapshot


def test_jobs_with_same_run_time_run_independently(spark, tmp_path, output):
    orders = [
        make_source_order(customer_id=None),
        make_source_order(product_name="new"),
        make_source_order(order_status=None),
    ]
    input_dir = write_tables(
        tmp_path,
        **make_minimal_star(source_customers=[customer(1)], source_orders=orders),
    )
    assert merge_orders_null_safe(spark, input_dir, output, RUN_TIME).count() == 1
    assert merge_orders(spark, input_dir, output, RUN_TIME).count() == 2
    assert rows_of(
        unresolved_source_orders(spark, input_dir, output, RUN_TIME), "reason"
    ) == [("no_customer_id",)]


def test_replay_reflects_rows_added_or_removed_since_last_run(spark, tmp_path, output):
    input_dir = write_tables(tmp_path, **make_minimal_star(f_order=[make_order(1)]))
    replay_load_history(spark, input_dir, output)
    write_file(
        Path(input_dir, F_ORDER.file_name, "later.parquet"),
        F_ORDER,
        [make_order(2, load_dttm=FRESH)],
    )
    assert rows_of(replay_load_history(spark, input_dir, output), "count_order") == [
        (2,)
    ]
    compact_repeated_orders(spark, input_dir, output)
    assert rows_of(replay_load_history(spark, input_dir, output), "count_order") == [
        (1,)
    ]


def test_stepwise_refresh_computes_delta_once_and_matches_refresh_datamart(
    spark, messy, tmp_path, output
):
    refresh.extract_delta(spark, messy, output)
    with stopped_at(refresh, "delta"), stopped_at(
        refresh, "changed_orders"
    ), stopped_at(refresh, "_stage_reports", 3):
        for step in DOWNSTREAM_STEPS:
            step(spark, messy, output)
    refresh.refresh_datamart(spark, messy, str(tmp_path / "at once"))
    stepwise, single_run = (
        Warehouse(spark, messy, output_dir)
        for output_dir in (output, str(tmp_path / "at once"))
    )
    for table in (DATAMART, LOAD_DATES):
        assert rows_of(stepwise.read(table)) == rows_of(single_run.read(table))


@pytest.mark.parametrize("steps_before", [0, 1, 5])
def test_next_refresh_includes_data_loaded_between_steps(
    spark, tmp_path, output, steps_before
):
    input_dir = write_tables(tmp_path / "start", **make_minimal_star())
    steps = (
        (refresh.extract_delta, *DOWNSTREAM_STEPS)
        if steps_before
        else (refresh.advance_load_date,)
    )
    for step in steps[:steps_before]:
        step(spark, input_dir, output)
    for day in (1, 2):
        source_tables = {
            "source_customers": [customer(day)],
            "source_orders": [make_source_order(customer_id=day)],
        }
        input_dir = write_tables(
            tmp_path / f"day{day}", **make_minimal_star(**source_tables)
        )
        onboard_changes(spark, input_dir, output, datetime(2024, 8, day, 3))
    for step in steps[steps_before:]:
        step(spark, input_dir, output)
    reported_customers = rows_of(
        refresh.refresh_datamart(spark, input_dir, output), "customer_name"
    )
    assert reported_customers == [("customer 1",), ("customer 2",)]


def test_waiting_order_is_released_exactly_once_without_source_rows(
    spark, tmp_path, output
):
    customers = [
        customer(2),
        customer(2, customer_id=3),
        customer(4, customer_email=None),
    ]
    orders = [
        make_source_order(customer_id=row["customer_id"], order_status=None)
        for row in customers
    ]
    input_dir = write_tables(
        tmp_path / "first",
        **make_minimal_star(source_customers=customers, source_orders=orders),
    )
    with stopped_at(warehouse_module, "publish_commit", call=3), pytest.raises(Stopped):
        retry_quarantined_orders(spark, input_dir, output, RUN_TIME)
    merge_customers(spark, input_dir, output, RUN_TIME)

    empty_source_dir = write_tables(tmp_path / "later", **make_minimal_star())
    retried_df = release_waiting_orders(
        spark, empty_source_dir, output, datetime(2024, 8, 1)
    )
    fact_rows = rows_of(
        Warehouse(spark, empty_source_dir, output).read(F_ORDER),
        "order_id",
        "load_dttm",
    )
    ((order_id, load_dttm),) = fact_rows
    assert load_dttm == datetime(2024, 8, 1)
    assert rows_of(retried_df, "source_customer_id", "order_id") == [
        (2, order_id),
        (3, order_id),
        (4, None),
    ]
    assert rows_of(
        release_waiting_orders(spark, empty_source_dir, output), "released"
    ) == [(False,)]
    warehouse = Warehouse(spark, empty_source_dir, output)
    assert rows_of(warehouse.read(F_ORDER), "order_id", "load_dttm") == fact_rows
    assert rows_of(warehouse.read(WAITING_ORDERS), "customer_name", "waited_for") == [
        ("customer 4", "customer")
    ]


def test_erases_only_customers_dormant_before_cutoff_and_absent_from_source(
    spark, tmp_path, output
):
    cutoff = date(2023, 11, 8)
    star = make_minimal_star(
        d_customer=[
            *map(customer, (1, 2, 3, 4)),
            customer(5, load_dttm=datetime(2023, 11, 7), customer_name=None),
        ],
        f_order=[
            make_order(1),
            *(make_order(i, customer_id=i, order_completion_date=None) for i in (2, 3)),
        ],
        source_customers=[customer(3), customer(5, customer_name=None)],
        customer_report_datamart=[
            make_report(7, customer_id=2),
            make_report(8, customer_id=9),
        ],
    )
    input_dir = write_tables(tmp_path, **star)
    erased_df = erase_dormant_customers(spark, input_dir, output, cutoff=cutoff)
    assert rows_of(
        erased_df.where("erased"), "row_id", "customer_name", "customer_birthday"
    ) == [
        (row_id, f"erased-{customer_id}", date(1900, 1, 1))
        for row_id, customer_id in ((2, 2), (5, 5), (7, 2))
    ]
    assert rows_of(
        erase_dormant_customers(spark, input_dir, output, cutoff=cutoff)
    ) == rows_of(erased_df)
    metric_columns = [name for name in REPORT_COLUMNS if name not in erased_df.columns]
    after_df, before_df = (
        Warehouse(spark, input_dir, output_dir).read(DATAMART)
        for output_dir in (output, None)
    )
    assert rows_of(after_df, "id", *metric_columns) == rows_of(
        before_df, "id", *metric_columns
    )
