"""Test audit findings that the ``messy`` fixture misses because its data is too irregular or its keys are valid."""

from decimal import Decimal

from starloom.audits.datamart import datamart_drift_audit
from starloom.audits.storage import stored_constraint_check
from tests.builders import (
    customer,
    make_order,
    make_report,
    make_minimal_star,
    write_tables,
)
from tests.comparing import assert_matches_reference, rows_of


def test_counts_constraint_violations(spark, tmp_path):
    orders = [
        make_order(1),
        make_order(1),
        make_order(1, craftsman_id=7),
        make_order(None),
        make_order(None, customer_id=None),
    ]
    input_dir = write_tables(
        tmp_path,
        **make_minimal_star(f_order=orders, d_customer=[customer(1, load_dttm=None)])
    )
    findings_df = stored_constraint_check(spark, input_dir)
    assert_matches_reference(stored_constraint_check, findings_df, input_dir)
    assert rows_of(findings_df.where("violations > 0")) == [
        ("d_customer", "load_dttm", "not_null", 1),
        ("f_order", "craftsman_id", "foreign_key", 1),
        ("f_order", "customer_id", "not_null", 1),
        ("f_order", "order_id", "not_null", 2),
        ("f_order", "order_id", "unique", 2),
    ]


def test_drift_audit_reports_each_verdict(spark, tmp_path):
    datamart_rows = [
        make_report(1, customer_money=Decimal("10.00")),
        make_report(2, customer_address="an old address"),
        make_report(3, count_order=2),
        make_report(4, report_period="2020-01"),
    ]
    input_dir = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=[make_order(1)], customer_report_datamart=datamart_rows
        )
    )
    assert rows_of(
        datamart_drift_audit(spark, input_dir),
        "id",
        "verdict",
        "attributes_stale",
        "is_repeat",
    ) == [
        (1, "equal", False, False),
        (2, "money_differs", True, True),
        (3, "count_differs", False, True),
        (4, "no_orders", False, False),
    ]


def test_drift_audit_ignores_orders_with_missing_dimension_rows(spark, tmp_path):
    orders = [
        make_order(1, customer_id=9),
        make_order(2, craftsman_id=9),
        make_order(3, customer_id=2, product_id=9),
    ]
    datamart_rows = [
        make_report(customer_id, customer_id=customer_id) for customer_id in (1, 2, 9)
    ]
    star_tables = make_minimal_star(
        d_customer=[customer(1), customer(2)],
        f_order=orders,
        customer_report_datamart=datamart_rows,
    )
    audit_df = datamart_drift_audit(spark, write_tables(tmp_path, **star_tables))
    assert (
        rows_of(audit_df, "actual_orders", "actual_money", "verdict")
        == [(0, 0, "no_orders")] * 3
    )
