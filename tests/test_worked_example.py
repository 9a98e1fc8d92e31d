"""Check each job against hand-calculated results for a small example dataset. A dash represents null."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from starloom.catalog import JOBS
from tests.builders import (
    FRESH,
    WATERMARK,
    make_craftsman,
    customer,
    make_order,
    product,
    make_report,
    make_source_order,
    write_tables,
)
from tests.comparing import rows_of


def progress(
    created_date: str | None, completion_date: str | None, status: str | None
) -> dict:
    dates = (
        date_str and date.fromisoformat(date_str)
        for date_str in (created_date, completion_date)
    )
    return dict(
        zip(
            ("order_created_date", "order_completion_date", "order_status"),
            (*dates, status),
        )
    )


NEWLY_LOADED_WOOL = {"product_id": 2, "load_dttm": FRESH}
EXAMPLE_TABLES = {
    "d_customer": [
        customer(1),
        customer(2),
        customer(3, customer_email=None, load_dttm=FRESH),
    ],
    "d_craftsman": [make_craftsman(1), make_craftsman(2)],
    "d_product": [
        product(1, "10.00"),
        product(2, "5.05", product_type="wool"),
        product(3, None, product_type=None),
        product(1, "12.00", product_id=4),
    ],
    "f_order": [
        make_order(1, **progress("2023-11-03", "2023-11-08", "done")),
        make_order(2, **progress("2023-11-03", None, "created")),
        make_order(
            3,
            **progress("2024-01-02", "2024-01-04", "done"),
            **NEWLY_LOADED_WOOL,
            craftsman_id=2,
        ),
        make_order(
            4,
            **progress("2024-01-03", "2024-01-04", "Done"),
            **NEWLY_LOADED_WOOL,
            craftsman_id=2,
        ),
        make_order(5, **progress("2023-11-03", "2023-11-04", "done"), customer_id=2),
        make_order(
            6,
            **progress("2023-10-30", "2023-10-31", "delivery"),
            **NEWLY_LOADED_WOOL,
            customer_id=2,
        ),
        make_order(
            7, **progress(None, None, None), customer_id=3, product_id=3, craftsman_id=2
        ),
        make_order(8, **progress("2023-11-03", "2023-11-02", "done"), customer_id=9),
    ],
    "customer_report_datamart": [
        make_report(1),
        make_report(2, report_period="2022-02"),
    ],
    "load_dates": [
        {"id": 1, "load_dttm": WATERMARK},
        {"id": 2, "load_dttm": date(2024, 1, 6)},
    ],
    "source_customers": [
        customer(1, customer_id=11),
        customer(1, customer_id=12, customer_address="2 New Road"),
        *[customer(4, customer_id=14)] * 2,
    ],
    "source_orders": [
        *[make_source_order(customer_id=11)] * 2,
        make_source_order(customer_id=None),
        make_source_order(
            **progress("2023-12-01", None, "created"),
            customer_id=14,
            product_type="wool",
            craftsman_address="9 Way",
        ),
    ],
}

# For each job: semicolon-separated select expressions, followed by the expected rows in order.
EXPECTED = {
    "changed_known_customers": ["*", "1, 2, 2"],
    "new_customer_report": [
        "* EXCEPT (customer_name, customer_address, customer_birthday)",
        "2, customer2@mail.test, 5.05, 0.51, 1, 5.05, 1.0, wool, 1, 0, 0, 1, 0, 1, 2023-10",
        "3, -, -, -, 1, -, -, -, 2, 0, 0, 0, 0, 0, -",
    ],
    "changed_customer_report": [
        "* EXCEPT (customer_name, customer_address, customer_birthday)",
        "1, customer1@mail.test, 10.10, 1.01, 2, 5.05, 1.5, toys, 1, 0, 0, 0, 1, 1, 2024-01",
    ],
    "publish_datamart": [
        "*",
        "1, update, 2, 2024-01, 2, 10.10",
        "2, insert, 1, 2023-10, 1, 5.05",
        "3, reject, 0, -, 1, -",
    ],
    "refresh_by_stages": [
        "*",
        "1, 1, True, 2024-01, 2, 10.10, 2024-06-26",
        "1, 2, False, 2023-10, 1, 5.05, 2024-06-26",
        "1, 3, False, -, 1, -, 2024-06-26",
        "2, 1, True, 2024-01, 2, 10.10, 2024-07-08",
        "2, 2, True, 2023-11, 1, 10.00, 2024-07-08",
        "2, 3, False, -, 1, -, 2024-07-08",
    ],
    "craftsman_monthly_report": [
        "*",
        "1, 2023-10, craftsman 1, 1, 1, 5.05, 0.51, 4.54, 1.0, 0, 1, wool",
        "1, 2023-11, craftsman 1, 3, 2, 30.00, 3.00, 27.00, 3.0, 2, 1, toys",
        "2, 2024-01, craftsman 2, 2, 1, 10.10, 1.01, 9.09, 1.5, 1, 1, wool",
    ],
    "order_star_export": [
        "order_id; product_type; diff_order_date; report_period; date(changed_at)",
        "1, toys, 5, 2023-11, 2024-01-05",
        "2, toys, -, 2023-11, 2024-01-05",
        "3, wool, 2, 2024-01, 2024-06-26",
        "4, wool, 1, 2024-01, 2024-06-26",
        "5, toys, 1, 2023-11, 2024-01-05",
        "6, wool, 1, 2023-10, 2024-06-26",
        "7, -, -, -, 2024-06-26",
    ],
    "land_source_orders": ["customer_id; copies", "-, 1", "11, 2", "14, 1"],
    "stream_land_source_orders": [
        "customer_id; accepted",
        "-, False",
        "11, True",
        "14, True",
    ],
    "stream_onboard_orders": [
        "customer_name; product_name; order_status",
        "customer 4, product 1, created",
    ],
    "resolve_order_keys": ["*", "1, 1, 1, 2023-11-03, 2023-11-08, done"],
    "retry_quarantined_orders": [
        "source_customer_id; customer_name; waited_for; released; order_id > 8",
        "-, -, customer, False, -",
        "14, customer 4, customer, True, True",
    ],
    "onboard_source_repeatable": [
        "*",
        *(
            "1, d_craftsman, 0, 1, 2",
            "1, d_customer, 1, 1, 4",
            "1, d_product, 0, 1, 4",
            "1, f_order, 1, 0, 9",
        ),
        *(
            "2, d_craftsman, 0, 0, 2",
            "2, d_customer, 0, 0, 4",
            "2, d_product, 0, 0, 4",
            "2, f_order, 0, 0, 9",
        ),
    ],
    "staging_row_counts": [
        "*",
        *("craftsman_versions, 2", "customers_landed, 3", "customers_read, 4"),
        *(
            "orders_landed, 3",
            "orders_read, 4",
            "orders_staged, 2",
            "product_versions, 2",
        ),
    ],
    "source_column_profile": [
        "* EXCEPT (table_name, row_count, empty_count, padded_count)",
        *(
            "craftsman_address, 0, 2, 3, 11",
            "craftsman_birthday, 0, 1, 4, -",
            "craftsman_email, 0, 1, 4, 20",
        ),
        *(
            "craftsman_name, 0, 1, 4, 11",
            "customer_address, 0, 3, 2, 11",
            "customer_birthday, 0, 1, 4, -",
        ),
        *(
            "customer_email, 0, 2, 2, 19",
            "customer_id, 0, 3, 2, -",
            "customer_id, 1, 2, 2, -",
        ),
        *(
            "customer_name, 0, 2, 2, 10",
            "order_completion_date, 1, 1, 3, -",
            "order_created_date, 0, 2, 3, -",
        ),
        *(
            "order_status, 0, 2, 3, 7",
            "product_description, 0, 1, 4, 12",
            "product_name, 0, 1, 4, 9",
        ),
        *("product_price, 0, 1, 4, -", "product_type, 0, 2, 3, 4"),
    ],
    "merge_key_conflicts": [
        "*",
        "craftsman, craftsman 1, craftsman1@mail.test, -, 2, 1, 1",
        "customer, customer 1, customer1@mail.test, -, 2, 1, 1",
        "product, product 1, made by hand, 10.00, 2, 1, 1",
    ],
    "dimension_change_feed": [
        "*",
        "craftsman, 1, address, 1 Loom Lane, 9 Way",
        "customer, 1, address, 1 Loom Lane, 2 New Road",
        "product, 1, type, toys, wool",
    ],
    "source_warehouse_reconciliation": [
        "*",
        *(
            "2023-10, 0, 0, 1, 0.00",
            "2023-11, 1, 0, 2, 0.00",
            "2023-12, 0, 1, 0, 10.00",
            "2024-01, 0, 0, 2, 0.00",
        ),
    ],
    "datamart_constraint_check": [
        "*",
        *("3, undated, avg_price_order, null", "3, undated, customer_email, null"),
        *("3, undated, customer_money, null", "3, undated, platform_money, null"),
        *("3, undated, report_period, null", "3, undated, top_product_category, null"),
    ],
    "unreported_customers": ["*", "2, 2, 1, 10.00, some", "3, 1, 1, 0.00, all"],
    "recompute_inflation_audit": [
        "*",
        "1, 2023-11, 4, 2, 20.00, 8, 80.00",
        "1, 2024-01, 4, 2, 10.10, 8, 40.40",
    ],
    "orphan_orders": ["*", "8, 1, 1, 9, 2023-11-03, True, False, False, 10.00"],
    "order_rule_violations": [
        "*",
        *("4, unknown_status, Done", "6, completed_but_open, delivery"),
        *(
            "7, bad_price, -",
            "7, no_created_date, -",
            "7, no_status, -",
            "8, completed_before_created, done",
        ),
    ],
    "delta_change_causes": [
        "*",
        "False, False, False, False, 3, 2, 1",
        "False, True, False, False, 1, 1, 1",
        "True, False, False, False, 3, 2, 1",
    ],
    "late_order_restatements": [
        "*",
        "2023-10, 1, 1, 5.05, 0.00, 240",
        "2024-01, 2, 1, 10.10, 0.00, 176",
    ],
    "load_volume_by_interval": [
        "* EXCEPT (last_load); date(last_load)",
        *(
            "d_craftsman, 1900-01-01, 2, 1, 2024-01-05",
            "d_customer, 1900-01-01, 2, 1, 2024-01-05",
        ),
        *(
            "d_customer, 2024-06-24, 1, 1, 2024-06-26",
            "d_product, 1900-01-01, 4, 1, 2024-01-05",
        ),
        *(
            "f_order, 1900-01-01, 5, 1, 2024-01-05",
            "f_order, 2024-06-24, 3, 1, 2024-06-26",
        ),
    ],
    "totals_as_of_load_dates": [
        "*",
        "2024-01-06, 2023-11, 3, 2, 30.00, 3",
        "2024-06-24, 2023-11, 3, 2, 30.00, 0",
    ],
    "customer_category_ranks": [
        "*",
        *(
            "1, toys, 2, 1, True",
            "1, wool, 2, 1, False",
            "2, toys, 1, 1, True",
            "2, wool, 1, 1, False",
        ),
    ],
    "customer_top_craftsmen": [
        "*",
        *("1, 1, 1, craftsman 1, 2, 20.00, 0.5", "1, 2, 2, craftsman 2, 2, 10.10, 0.5"),
        *("2, 1, 1, craftsman 1, 2, 15.05, 1.0", "3, 1, 2, craftsman 2, 1, -, 1.0"),
    ],
    "customer_spend_trend": [
        "*",
        "1, 2023-11, 2, 20.00, -, 20.00, 20.00",
        "1, 2023-12, 0, 0.00, -20.00, 20.00, 20.00",
        "1, 2024-01, 2, 10.10, 10.10, 30.10, 30.10",
        "2, 2023-10, 1, 5.05, -, 5.05, 5.05",
        "2, 2023-11, 1, 10.00, 4.95, 15.05, 15.05",
    ],
    "customer_cohort_retention": [
        "*",
        *("2023-10, 0, 1, 1, 1.0, 5.05", "2023-10, 1, 1, 1, 1.0, 10.00"),
        *("2023-11, 0, 1, 1, 1.0, 20.00", "2023-11, 2, 1, 1, 1.0, 10.10"),
    ],
    "customer_rfm_scores": [
        "*",
        "1, 2024-01-03, 4, 30.10, 3, 3, 3",
        "2, 2023-11-03, 2, 15.05, 1, 1, 1",
    ],
    "current_order_status": [
        "order_id; order_status; fact_rows; statuses",
        *(
            "1, done, 2, 2",
            "3, done, 1, 1",
            "4, Done, 1, 1",
            "5, done, 1, 1",
            "6, delivery, 1, 1",
            "8, done, 1, 1",
        ),
    ],
    "open_order_backlog": [
        "*",
        *("2023-10-30, wool, 1, 5.05", "2023-11-03, toys, 2, 20.00"),
        *(f"2023-11-0{day}, toys, 1, 10.00" for day in (4, 5, 6, 7)),
        *("2024-01-02, wool, 1, 5.05", "2024-01-03, wool, 2, 10.10"),
    ],
    "craftsman_completion_percentiles": [
        "*",
        "1, 3, 1.0, 4.2, 0.0",
        "2, 2, 1.5, 1.9, 0.5",
    ],
    "product_price_history": [
        "*",
        "1, 1, 1, 10.00, -, 4, 2023-11-03, 2023-11-03",
        "2, 2, 1, 5.05, -, 3, 2023-10-30, 2024-01-03",
        "4, 1, 2, 12.00, 2.00, 0, -, -",
    ],
    "craftsman_address_history": [
        "* EXCEPT (craftsman_email)",
        "craftsman 1, 1, 1 Loom Lane, 2023-11-03, 2023-12-01, 1",
        "craftsman 1, 2, 9 Way, 2023-12-01, -, 1",
    ],
    "commission_rollup": [
        "*",
        *(
            "2023, False, toys, 3, 2, 2, 1, 30.00, 3.00",
            "2023, False, wool, 1, 1, 0, 1, 5.05, 0.51",
        ),
        "2023, True, , 4, 2, 2, 2, 35.05, 3.51",
        *(
            "2023-10, False, wool, 1, 1, 0, 1, 5.05, 0.51",
            "2023-10, True, , 1, 1, 0, 1, 5.05, 0.51",
        ),
        *(
            "2023-11, False, toys, 3, 2, 2, 1, 30.00, 3.00",
            "2023-11, True, , 3, 2, 2, 1, 30.00, 3.00",
        ),
        *(
            "2024, False, wool, 2, 1, 1, 1, 10.10, 1.01",
            "2024, True, , 2, 1, 1, 1, 10.10, 1.01",
        ),
        *(
            "2024-01, False, wool, 2, 1, 1, 1, 10.10, 1.01",
            "2024-01, True, , 2, 1, 1, 1, 10.10, 1.01",
        ),
        *(
            "all, False, toys, 3, 2, 2, 1, 30.00, 3.00",
            "all, False, wool, 3, 2, 1, 2, 15.15, 1.52",
        ),
        "all, True, , 6, 2, 3, 3, 45.15, 4.52",
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables = write_tables(tmp_path_factory.mktemp("shop"), **EXAMPLE_TABLES)

    def run_and_format(job_name: str) -> list[str]:
        rows = rows_of(
            JOBS[job_name](spark, tables).selectExpr(*EXPECTED[job_name][0].split(";"))
        )
        return [
            ", ".join("-" if value is None else str(value) for value in row)
            for row in rows
        ]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job_name: pool.submit(run_and_format, job_name)
            for job_name in selected_jobs
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1:]
