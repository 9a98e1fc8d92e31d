"""Tests for stream restarts and newly arriving files. Multi-batch results are covered by the definition tests."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.catalog import STREAMS
from starloom.jobs import loading, publishing
from starloom.sources import warehouse as warehouse_module
from starloom.sources.tables import (
    D_CUSTOMER,
    DATAMART,
    F_ORDER,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    STAR_TABLES,
)
from starloom.sources.warehouse import Warehouse
from starloom.streaming.boards import stream_load_monitor, stream_order_status_board
from starloom.streaming.customers import stream_merge_customers
from starloom.streaming.onboarding import stream_source_to_datamart
from starloom.streaming.reports import stream_monthly_report
from tests.builders import (
    make_craftsman,
    customer,
    make_order,
    make_report,
    make_minimal_star,
    make_source_order,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_reference, rows_of
from tests.stopping import stopped_at


def add_input_file(input_dir: str, table, rows) -> Path:
    path = Path(input_dir, table.file_name, "later.parquet")
    write_file(path, table, rows)
    return path


@pytest.mark.parametrize("stream", STREAMS)
def test_rows_are_processed_exactly_once_on_failure_before_or_after_commit(
    spark, messy, output, stream
):
    for after_commit in (True, False):
        with stopped_at(warehouse_module, "publish_commit", after=after_commit):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                stream(spark, messy, output, files_per_batch=2)
    assert_matches_reference(
        stream, stream(spark, messy, output, files_per_batch=2), messy
    )


def test_late_arriving_older_customer_version_does_not_change_address_or_id(
    spark, tmp_path, output
):
    newer_version = customer(1, customer_id=9, customer_address="9 New Road")
    input_dir = write_tables(
        tmp_path / "input",
        source_customers=[newer_version, customer(2, customer_name=None)],
    )
    initial_rows = rows_of(stream_merge_customers(spark, input_dir, output))
    initial_load_dttm = (
        Warehouse(spark, input_dir, output).read(D_CUSTOMER).first().load_dttm
    )
    add_input_file(input_dir, SOURCE_CUSTOMERS, [customer(1)])
    assert rows_of(stream_merge_customers(spark, input_dir, output)) == initial_rows
    warehouse = Warehouse(spark, input_dir, output)
    assert warehouse.read(D_CUSTOMER).first().load_dttm > initial_load_dttm
    assert rows_of(warehouse.read(loading.QUARANTINED_MEMBERS), "key_detail") == [
        ("customer2@mail.test",)
    ]


def test_completing_oldest_open_order_updates_status_board(spark, tmp_path, output):
    january, march = ({"order_created_date": date(2024, month, 1)} for month in (1, 3))
    fact_rows = [
        make_order(1, **january, order_status="created"),
        make_order(2, **march, order_status="delivery"),
    ]
    input_dir = write_tables(tmp_path / "input", f_order=fact_rows)
    assert rows_of(stream_order_status_board(spark, input_dir, output)) == [
        (1, 1, 0, 1, 0, 0, date(2024, 1, 1))
    ]
    add_input_file(
        input_dir,
        F_ORDER,
        [make_order(3, **january), make_order(4, **march, order_status="created")],
    )
    assert rows_of(stream_order_status_board(spark, input_dir, output)) == [
        (1, 0, 0, 1, 1, 0, date(2024, 3, 1))
    ]


def test_past_months_are_rewritten_only_when_top_craftsman_changes(
    spark, tmp_path, output
):
    dimensions = {
        "d_customer": [customer(1), customer(2)],
        "d_craftsman": [make_craftsman(1), make_craftsman(2)],
    }
    input_dir = write_tables(
        tmp_path / "input",
        **make_minimal_star(
            f_order=[make_order(1), make_order(2, customer_id=2)], **dimensions
        ),
    )
    stream_monthly_report(spark, input_dir, output)
    may = {"order_created_date": date(2024, 5, 1), "craftsman_id": 2}
    add_input_file(
        input_dir,
        F_ORDER,
        [
            make_order(3, **may),
            make_order(4, **may),
            make_order(5, **may, customer_id=2),
        ],
    )
    top_craftsmen = rows_of(
        stream_monthly_report(spark, input_dir, output),
        "customer_id",
        "top_craftsman_id",
    )
    assert top_craftsmen == [(1, 2), (1, 2), (2, 1), (2, 1)]
    assert Warehouse(spark, input_dir, output).last_run(
        "stream_monthly_report"
    ).written["live_report"] == {"rows": 3}


def test_streamed_orders_are_published_to_datamart_or_quarantined(
    spark, tmp_path, output
):
    source_tables = {
        "source_customers": [customer(1), customer(2, customer_address=None)],
        "source_orders": [
            make_source_order(),
            make_source_order(customer_id=2),
            make_source_order(customer_id=3),
        ],
    }
    input_dir = write_tables(
        tmp_path / "input",
        **make_minimal_star(customer_report_datamart=[make_report(4)], **source_tables),
    )
    stream_source_to_datamart(spark, input_dir, output)
    add_input_file(
        input_dir,
        SOURCE_ORDERS,
        [make_source_order(), make_source_order(order_status="delivery")],
    )
    stream_source_to_datamart(spark, input_dir, output)

    warehouse = Warehouse(spark, input_dir, output)
    assert rows_of(
        warehouse.read(DATAMART), "id", "count_order", "top_product_category"
    ) == [(4, 2, "toys")]
    assert rows_of(warehouse.read(publishing.QUARANTINED_REPORTS), "reason") == [
        ("customer_address null",)
    ]
    assert rows_of(warehouse.read(loading.QUARANTINED_ORDERS), "reason") == [
        ("unknown_customer",)
    ]
    assert warehouse.read(F_ORDER).select("load_dttm").distinct().count() == 2


def test_stream_output_is_independent_of_batch_size_and_arrival_order(spark, tmp_path):
    def make_sale(
        customer_id: int, day: int, name: str, category: str | None, **overrides
    ) -> dict:
        product = {"product_name": name, "product_type": category}
        return make_source_order(
            customer_id=customer_id,
            order_created_date=date(2023, 11, day),
            **product,
            **overrides,
        )

    new_craftsman = {"craftsman_name": "newcomer"}
    files = [
        [
            make_sale(1, 1, "a", None),
            make_sale(2, 1, "b", "wool"),
            make_sale(3, 1, "b", "wool"),
            make_sale(4, 1, "c", "toys", **new_craftsman),
        ],
        [
            make_sale(5, 2, "a", "wool"),
            make_sale(5, 2, "b", None, **new_craftsman, craftsman_address="2 New Road"),
        ],
        [
            make_sale(4, 3, "d", "toys", product_price=Decimal("1999999999.00")),
            make_sale(5, 1, "a", "toys"),
        ],
    ]
    customers = [
        *map(customer, range(1, 6)),
        customer(5, customer_id=6, customer_address="6 New Road"),
    ]

    def run_and_snapshot(
        scenario: str, input_files: list[list[dict]], files_per_batch: int
    ) -> list:
        star = make_minimal_star(
            d_customer=customers[:2],
            customer_report_datamart=[make_report(1, customer_id=2)],
        )
        input_dir = write_tables(
            tmp_path / scenario, **star, source_customers=customers
        )
        output = str(tmp_path / f"{scenario} out")
        for file_index, rows in enumerate(input_files):
            path = Path(input_dir, SOURCE_ORDERS.file_name, f"{file_index}.parquet")
            write_file(path, SOURCE_ORDERS, rows)
            os.utime(path, (file_index, file_index))
        stream_source_to_datamart(spark, input_dir, output, files_per_batch)
        table_dfs = Warehouse(spark, input_dir, output).read_all(*STAR_TABLES, DATAMART)
        return [
            rows_of(
                df, *(name for name in df.columns if not name.endswith(("id", "dttm")))
            )
            for df in table_dfs
        ]

    single_batch = run_and_snapshot("at once", files, 3)
    assert (
        run_and_snapshot("one by one", files, 1)
        == single_batch
        == run_and_snapshot("reversed", files[::-1], 1)
    )
    assert [(row[0], row[1], row[9]) for row in single_batch[-1]] == [
        ("customer 1", "1 Loom Lane", "wool"),
        ("customer 2", "2 Loom Lane", "stale"),
        ("customer 5", "6 New Road", "wool"),
    ]


def test_late_arriving_file_with_old_modification_time_is_processed(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path / "input", **make_minimal_star(f_order=[make_order(1)])
    )
    stream_load_monitor(spark, input_dir, output)
    os.utime(add_input_file(input_dir, F_ORDER, [make_order(2)]), (0, 0))
    assert rows_of(stream_load_monitor(spark, input_dir, output), "fact_rows") == [(2,)]


def test_polling_stream_picks_up_new_files_while_running(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "input", **make_minimal_star(f_order=[make_order(1)])
    )
    original_publish = warehouse_module.publish_commit

    def publish_and_add_file(folder, commit):
        original_publish(folder, commit)
        if commit.number == 1:
            add_input_file(input_dir, F_ORDER, [make_order(2)])

    monkeypatch.setattr(warehouse_module, "publish_commit", publish_and_add_file)
    with stopped_at(warehouse_module, "publish_commit", call=2, after=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            stream_load_monitor(spark, input_dir, output, poll_seconds=1)
    assert rows_of(stream_load_monitor(spark, input_dir, output), "fact_rows") == [(2,)]
