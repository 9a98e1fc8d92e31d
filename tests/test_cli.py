from datetime import date, datetime

import pytest

from starloom.catalog import JOBS
from starloom.cli import main
from starloom.sources.tables import D_CUSTOMER
from starloom.sources.warehouse import Warehouse
from tests.builders import (
    customer,
    make_order,
    make_minimal_star,
    make_source_order,
    write_tables,
)
from tests.comparing import rows_of


def test_every_job_prints_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main(argv)
        assert exc_info.value.code == 0
    assert "--first-period" in capsys.readouterr().out


def test_write_job_requires_output_argument(empty, capsys):
    with pytest.raises(SystemExit):
        main(["refresh_datamart", "--input", empty])
    assert "--output" in capsys.readouterr().err


def test_run_time_is_stored_as_utc(spark, tmp_path, output, capsys):
    input_dir = write_tables(tmp_path, source_customers=[customer(1)])
    main(
        [
            "merge_customers",
            "--input",
            input_dir,
            "--output",
            output,
            "--run-time",
            "2024-08-01T05:30+02:00",
        ]
    )
    assert "inserted" in capsys.readouterr().out
    assert Warehouse(spark, input_dir, output).read(
        D_CUSTOMER
    ).first().load_dttm == datetime(2024, 8, 1, 3, 30)


def test_save_writes_all_rows_regardless_of_show_limit(spark, tmp_path, output):
    input_dir = write_tables(tmp_path, **make_minimal_star(f_order=[make_order(1)]))
    main(
        [
            "open_order_backlog",
            "--input",
            input_dir,
            "--first-day",
            "2023-11-06",
            "--save",
            output,
            "--show",
            "1",
        ]
    )
    assert rows_of(spark.read.parquet(output), "backlog_date") == [
        (date(2023, 11, 6),),
        (date(2023, 11, 7),),
    ]


def test_options_are_passed_to_data_sink(spark, messy, tmp_path, output):
    sink_args = [
        "--data-format",
        "csv",
        "--options",
        f"path={tmp_path / 'log'}",
        "sep=;",
    ]
    main(
        [
            "export_table",
            "--input",
            messy,
            "--output",
            output,
            "--table",
            "load_dates",
            *sink_args,
        ]
    )
    assert next((tmp_path / "log").glob("*.csv")).read_text().startswith("id;load_dttm")


def test_quarantine_tables_can_be_queried_and_exported(spark, tmp_path, output, capsys):
    io_args = [
        "--input",
        write_tables(tmp_path, source_orders=[make_source_order()]),
        "--output",
        output,
    ]
    main(["unresolved_source_orders", *io_args, "--show", "0"])
    query = "SELECT reason FROM quarantine_orders ANTI JOIN source_customers USING (customer_id)"
    main(["run_sql", *io_args, "--query", query])
    assert "unknown_customer" in capsys.readouterr().out
    sink_args = ["--data-format", "json", "--options", f"path={tmp_path / 'lost'}"]
    main(["export_table", *io_args, "--table", "quarantine_orders", *sink_args])
    assert "unknown_customer" in next((tmp_path / "lost").glob("*.json")).read_text()
    with pytest.raises(ValueError, match="quarantine is none of .*quarantine_orders"):
        main(["export_table", *io_args, "--table", "quarantine", *sink_args])
