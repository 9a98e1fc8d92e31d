"""Test datamart metrics against hand-computed values, and datamart state across reruns and interruptions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.jobs import monthly, publishing
from starloom.jobs.exports import CUSTOMER_REPORT, monthly_customer_report
from starloom.jobs.merges import merge_orders
from starloom.jobs.monthly import (
    backfill_report_periods,
    rebuild_monthly_datamart,
    refresh_monthly_datamart,
    resume_refresh_after_stop,
)
from starloom.jobs.onboarding import onboard_changes
from starloom.jobs.refresh import (
    advance_load_date,
    extract_delta,
    rebuild_datamart,
    refresh_datamart,
    reset_datamart,
    source_to_datamart,
)
from starloom.jobs.replay import replay_load_history
from starloom.plans.constraints import DuplicateKeyError
from starloom.sources import warehouse as warehouse_module
from starloom.sources.tables import DATAMART, F_ORDER, LOAD_DATES, REPORT_COLUMNS
from starloom.sources.warehouse import Warehouse
from tests.builders import (
    AT_WATERMARK,
    FRESH,
    OLD,
    RUN_TIME,
    WATERMARK,
    make_craftsman,
    customer,
    make_order,
    product,
    make_report,
    make_minimal_star,
    make_source_order,
    write_tables,
)
from tests.comparing import assert_matches_reference, rows_of
from tests.stopping import Stopped, stopped_at

NEXT_DAY = RUN_TIME + timedelta(days=1)


def read_load_dates(spark, tables, output):
    return [
        load_date
        for _, load_date in rows_of(Warehouse(spark, tables, output).read(LOAD_DATES))
    ]


def test_customer_metrics_match_hand_computed_values(spark, tmp_path, output):
    def make_november_order(order_id, days, status, **overrides):
        completion_date = None if days is None else date(2023, 11, 3) + timedelta(days)
        return make_order(
            order_id,
            order_completion_date=completion_date,
            order_status=status,
            load_dttm=FRESH,
            **overrides,
        )

    facts = [
        make_november_order(1, 1, "done"),
        make_november_order(2, 4, "Done", product_id=2),
        make_november_order(3, None, None, product_id=3),
    ]
    january_fields = {
        "order_created_date": date(2023, 1, 9),
        "product_id": 2,
        "craftsman_id": 2,
    }
    facts += [make_order(order_id, **january_fields) for order_id in range(4, 8)]
    products = [
        product(1, "0.02"),
        product(2, "0.03", product_type="wool"),
        product(3, None),
    ]
    dimensions = {
        "d_product": products,
        "d_craftsman": [make_craftsman(1), make_craftsman(2)],
    }
    existing_reports = [make_report(5), make_report(8, report_period="2022-02")]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=facts, customer_report_datamart=existing_reports, **dimensions
        ),
    )

    expected = make_report(
        5,
        customer_money=Decimal("0.05"),
        platform_money=Decimal("0.01"),
        avg_price_order=Decimal("0.03"),
        median_time_order_completed=Decimal("2.5"),
        top_product_category="wool",
        top_craftsman_id=2,
        count_order=3,
        count_order_created=0,
        count_order_in_progress=0,
        count_order_delivery=0,
        count_order_done=1,
        count_order_not_done=1,
    )
    expected_values = tuple(expected[name] for name in REPORT_COLUMNS)
    assert rows_of(refresh_datamart(spark, tables, output)) == [
        (5, *expected_values),
        (8, *expected_values),
    ]


def test_null_median_overwrites_existing_value(spark, tmp_path, output):
    facts = [make_order(1, order_completion_date=None, load_dttm=FRESH)]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(f_order=facts, customer_report_datamart=[make_report(1)]),
    )
    assert rows_of(
        refresh_datamart(spark, tables, output), "id", "median_time_order_completed"
    ) == [(1, None)]


def test_invalid_reports_are_quarantined_and_leave_datamart_unchanged(
    spark, tmp_path, output
):
    dimensions = {
        "d_customer": [customer(1), customer(2, customer_email=None)],
        "d_product": [product(1), product(2, "999999999.95")],
    }
    facts = [
        make_order(1, product_id=2, load_dttm=FRESH),
        make_order(2, customer_id=2, load_dttm=FRESH),
    ]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=facts, customer_report_datamart=[make_report(1)], **dimensions
        ),
    )
    assert rows_of(
        refresh_datamart(spark, tables, output), "id", "top_product_category"
    ) == [(1, "stale")]
    quarantined = Warehouse(spark, tables, output).read(publishing.QUARANTINED_REPORTS)
    assert rows_of(quarantined, "customer_id", "reason") == [
        (1, "platform_money overflow, avg_price_order overflow"),
        (2, "customer_email null"),
    ]


def test_duplicate_id_aborts_publish(spark, tmp_path, output):
    existing_reports = [make_report(1), make_report(1, customer_id=2)]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=[make_order(1, load_dttm=FRESH)],
            customer_report_datamart=existing_reports,
        ),
    )
    with pytest.raises(DuplicateKeyError):
        refresh_datamart(spark, tables, output)
    assert read_load_dates(spark, tables, output) == [WATERMARK]


def test_delta_excludes_rows_loaded_exactly_at_watermark(spark, tmp_path, output):
    facts = [
        make_order(1, load_dttm=AT_WATERMARK),
        make_order(2, load_dttm=AT_WATERMARK + timedelta(microseconds=1)),
    ]
    tables = write_tables(tmp_path, **make_minimal_star(f_order=facts))
    assert rows_of(extract_delta(spark, tables, output), "order_id") == [(2,)]


def test_delta_matches_reference_when_changed_members_exceed_broadcast_threshold(
    spark, messy, output, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8b"})
    assert_matches_reference(extract_delta, extract_delta(spark, messy, output), messy)


@pytest.mark.parametrize(
    ("job", "fact_load", "logged"),
    [
        (refresh_datamart, FRESH, OLD),
        (refresh_datamart, OLD, RUN_TIME),
        (advance_load_date, FRESH, OLD),
        (refresh_monthly_datamart, FRESH, FRESH),
        (refresh_monthly_datamart, OLD, RUN_TIME),
        (resume_refresh_after_stop, FRESH, FRESH),
    ],
)
def test_exactly_one_load_date_is_logged(
    spark, tmp_path, output, job, fact_load, logged
):
    tables = write_tables(
        tmp_path, **make_minimal_star(f_order=[make_order(1, load_dttm=fact_load)])
    )
    job(spark, tables, output, RUN_TIME)
    assert read_load_dates(spark, tables, output) == [WATERMARK, logged.date()]


def test_reset_and_rebuild_reinitialize_load_log(spark, tmp_path, output):
    existing_reports = [make_report(1, customer_id=7)]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=[make_order(1)], customer_report_datamart=existing_reports
        ),
    )
    reset_df = reset_datamart(spark, tables, output)
    assert reset_df.isEmpty() and dict(reset_df.dtypes) == DATAMART.columns
    assert read_load_dates(spark, tables, output) == []
    assert rows_of(rebuild_datamart(spark, tables, output), "customer_id") == [(1,)]
    assert read_load_dates(spark, tables, output) == [OLD.date()]


def test_restart_does_not_repeat_onboarding_or_publishing(spark, messy, output):
    with stopped_at(publishing, "log_load_date"), pytest.raises(Stopped):
        source_to_datamart(spark, messy, output, RUN_TIME)
    interrupted_warehouse = Warehouse(spark, messy, output)
    assert rows_of(interrupted_warehouse.read(DATAMART)) == rows_of(
        Warehouse(spark, messy).read(DATAMART)
    )

    source_to_datamart(spark, messy, output, RUN_TIME)
    assert_matches_reference(
        source_to_datamart, source_to_datamart(spark, messy, output, RUN_TIME), messy
    )
    final_warehouse = Warehouse(spark, messy, output)
    assert rows_of(final_warehouse.read(F_ORDER)) == rows_of(
        interrupted_warehouse.read(F_ORDER)
    )
    assert (
        final_warehouse.read(LOAD_DATES).count()
        == interrupted_warehouse.read(LOAD_DATES).count() + 1
    )


def test_future_watermark_does_not_skip_newly_loaded_rows(spark, tmp_path, output):
    source = {"source_customers": [customer(1)], "source_orders": [make_source_order()]}
    tables = write_tables(
        tmp_path, load_dates=[{"id": 1, "load_dttm": NEXT_DAY.date()}], **source
    )
    assert rows_of(
        source_to_datamart(spark, tables, output, RUN_TIME), "customer_name"
    ) == [("customer 1",)]


@pytest.mark.parametrize("refresh", [refresh_datamart, refresh_monthly_datamart])
def test_refresh_includes_late_commit_with_load_time_before_watermark(
    spark, tmp_path, output, refresh
):
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            source_customers=[customer(1)], source_orders=[make_source_order()]
        ),
    )
    advance_load_date(spark, tables, output, NEXT_DAY)
    merge_orders(spark, tables, output, RUN_TIME)
    assert rows_of(refresh(spark, tables, output, NEXT_DAY), "customer_id") == [(1,)]
    assert extract_delta(spark, tables, output).isEmpty()


def test_monthly_refresh_resumes_from_staged_reports_and_is_idempotent(
    spark, messy, output
):
    with stopped_at(publishing, "log_load_date"), pytest.raises(Stopped):
        refresh_monthly_datamart(spark, messy, output, RUN_TIME)
    with stopped_at(monthly, "stage_monthly_reports"):
        resumed = refresh_monthly_datamart(spark, messy, output, RUN_TIME)
    assert_matches_reference(refresh_monthly_datamart, resumed, messy)
    assert rows_of(refresh_monthly_datamart(spark, messy, output, NEXT_DAY)) == rows_of(
        resumed
    )
    assert (
        Warehouse(spark, messy, output)
        .last_run("refresh_monthly_datamart")
        .written[DATAMART.name]["rows"]
        == 0
    )


def test_daily_incremental_refreshes_match_full_rebuild(spark, tmp_path, output):
    late_order_fields = {
        "order_created_date": date(2021, 2, 3),
        "craftsman_name": "newcomer",
    }
    extracts = [
        (
            [customer(1), customer(2)],
            [make_source_order(), make_source_order(customer_id=2)],
        ),
        (
            [customer(1), customer(3)],
            [
                make_source_order(**late_order_fields),
                make_source_order(**late_order_fields, order_status="delivery"),
            ],
        ),
        (
            [customer(2, customer_address="2 New Road"), customer(3)],
            [make_source_order(customer_id=3, product_type="wool")],
        ),
    ]
    for day, (customers, orders) in enumerate(extracts, start=1):
        tables = write_tables(
            tmp_path / f"day{day}", source_customers=customers, source_orders=orders
        )
        onboard_changes(spark, tables, output, datetime(2024, 8, day))
        refreshed = refresh_monthly_datamart(
            spark, tables, output, datetime(2024, 8, day, 1)
        )
    assert refreshed.count() == 4
    assert rows_of(refreshed, *REPORT_COLUMNS) == rows_of(
        rebuild_monthly_datamart(spark, tables, output), *REPORT_COLUMNS
    )


def test_backfill_overwrites_only_requested_periods_and_preserves_load_log(
    spark, tmp_path, output
):
    facts = [
        make_order(month, order_created_date=date(2022, month, 1))
        for month in (1, 2, 4)
    ]
    existing_reports = [
        make_report(month, report_period=f"2022-0{month}") for month in (1, 2, 3)
    ]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(f_order=facts, customer_report_datamart=existing_reports),
    )
    backfilled = backfill_report_periods(
        spark, tables, output, first_period="2022-02", last_period="2022-04"
    )
    periods = rows_of(
        backfilled.selectExpr("report_period", "id > 3", "top_product_category")
    )
    assert periods == [
        ("2022-01", False, "stale"),
        ("2022-02", True, "toys"),
        ("2022-04", True, "toys"),
    ]
    assert read_load_dates(spark, tables, output) == [WATERMARK]
    with pytest.raises(ValueError, match="lies before"):
        backfill_report_periods(
            spark, tables, output, first_period="2022-02", last_period="2022-01"
        )


def test_replay_resumes_after_last_committed_year(spark, messy, output):
    with stopped_at(warehouse_module, "publish_commit", call=3), pytest.raises(Stopped):
        replay_load_history(spark, messy, output)
    assert Warehouse(spark, messy, output).last_run("replay_load_history").mark == 2022
    assert_matches_reference(
        replay_load_history, replay_load_history(spark, messy, output), messy
    )
    last_run = Warehouse(spark, messy, output).last_run("replay_load_history")
    assert (last_run.mark, last_run.commit) == (2025, 5)


def test_reading_one_report_period_prunes_other_partitions(spark, messy, output):
    full_report = monthly_customer_report(spark, messy, output)
    period_report = Warehouse(spark, messy, output).read(CUSTOMER_REPORT, ["2023-12"])
    assert rows_of(period_report) == rows_of(
        full_report.where("report_period = '2023-12'")
    )
    assert period_report.inputFiles() and all(
        "month=2023-12" in path for path in period_report.inputFiles()
    )
