"""Test boundary conditions and tie-breaking in the analytics jobs using hand-computed cases."""

from datetime import date

from starloom.analytics.customers import customer_revenue_classes
from starloom.analytics.identity import customer_identity_clusters, source_near_matches
from starloom.analytics.sales import top_products_per_category
from tests.builders import (
    customer,
    make_order,
    product,
    make_minimal_star,
    write_tables,
)
from tests.comparing import assert_matches_reference, rows_of


def test_revenue_class_upper_bounds_are_inclusive(spark, tmp_path):
    prices = {1: "80.00", 2: "15.00", 3: "5.00"}
    star_tables = make_minimal_star(
        d_customer=[customer(customer_id) for customer_id in prices],
        d_product=[product(product_id, price) for product_id, price in prices.items()],
        f_order=[make_order(key, customer_id=key, product_id=key) for key in prices],
    )
    classes_df = customer_revenue_classes(spark, write_tables(tmp_path, **star_tables))
    assert rows_of(classes_df, "running_share", "revenue_class") == [
        (0.8, "A"),
        (0.95, "B"),
        (1.0, "C"),
    ]


def test_product_revenue_ties_break_by_order_count_then_id(spark, tmp_path):
    products = [product(1, "10.00"), product(2, "10.00"), product(3, "5.00")]
    orders = [
        make_order(order_id, product_id=product_id)
        for order_id, product_id in enumerate([1, 2, 3, 3])
    ]
    top_products_df = top_products_per_category(
        spark,
        write_tables(tmp_path, **make_minimal_star(d_product=products, f_order=orders)),
    )
    assert rows_of(top_products_df, "position", "product_id") == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


def test_identity_clusters_link_transitively_on_normalized_non_blank_values(
    spark, tmp_path
):
    customers = [
        customer(1, customer_email="ada@mail.test"),
        customer(2, customer_email=" ADA@mail.test ", customer_name="Ada Loom"),
        customer(3, customer_email=" ", customer_name="ada loom "),
        customer(
            4,
            customer_email=" ",
            customer_name="Ada Loom",
            customer_birthday=date(1990, 1, 1),
        ),
        customer(5, customer_email="\tada@mail.test"),
    ]
    input_dir = write_tables(
        tmp_path,
        d_customer=customers,
        f_order=[make_order(1), make_order(2, customer_id=3)],
    )
    clusters = [
        row[1:] for row in rows_of(customer_identity_clusters(spark, input_dir))
    ]
    assert clusters == [(1, 3, 2), (1, 3, 2), (1, 3, 2), (4, 1, 0), (5, 1, 0)]


def test_finds_all_near_matches_when_all_customers_share_a_birthday(spark, tmp_path):
    customers = [customer(i * 7919) for i in range(400)]
    input_dir = write_tables(
        tmp_path, source_customers=customers[::2], d_customer=customers[1::2]
    )
    assert (
        assert_matches_reference(
            source_near_matches, source_near_matches(spark, input_dir), input_dir
        )
        > 0
    )
