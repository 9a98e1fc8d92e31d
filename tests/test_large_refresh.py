"""Test shuffles and storage layout when loading and refreshing large tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.jobs import refresh
from starloom.jobs.loading import read_dimensions
from starloom.operators import joins
from starloom.plans.reports import materialize_sales, build_latest_month_report
from starloom.plans.staging import (
    Source,
    build_craftsman_product_lookups,
    resolve_order_keys,
)
from starloom.plans.star import read_star
from starloom.sources.warehouse import Warehouse
from tests.builders import WATERMARK
from tests.comparing import assert_matches_reference, query_joined_orders, rows_of
from tests.test_shuffles import count_shuffles_with_columns, get_shuffle_columns


@pytest.fixture(autouse=True)
def no_table_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_delta_is_zstd_compressed_and_sorted_by_customer(spark, messy, output):
    assert assert_matches_reference(
        refresh.extract_delta, refresh.extract_delta(spark, messy, output), messy
    )
    files = [
        pq.ParquetFile(path) for path in Path(output).glob("stage_delta/*/*.parquet")
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    for file in files:
        customer_ids = file.read()["customer_id"].to_pylist()
        assert customer_ids == sorted(customer_ids)


def test_customer_history_already_in_delta_is_not_rejoined(spark, messy, monkeypatch):
    rejoined_ids = set()
    original_for_customers = refresh.Star.for_customers

    def spy_for_customers(star, customers_df):
        rejoined_ids.update(rows_of(customers_df, "customer_id"))
        return original_for_customers(star, customers_df)

    monkeypatch.setattr(refresh.Star, "for_customers", spy_for_customers)
    assert assert_matches_reference(
        refresh.refresh_datamart, refresh.refresh_datamart(spark, messy), messy
    )
    changed_filter = f"customer_id IN (SELECT customer_id FROM d_customer WHERE load_dttm > DATE '{WATERMARK}')"
    changed_ids = set(query_joined_orders(messy, "customer_id", changed_filter))
    assert changed_ids and rejoined_ids and not changed_ids & rejoined_ids


def test_latest_month_report_shuffles_orders_once(spark, messy, settings, monkeypatch):
    star = read_star(spark, messy)
    sales = materialize_sales(star.sales())
    monkeypatch.setattr(
        joins,
        "ROWS_PER_SALT",
        sales.count() // sales.select("customer_id").distinct().count(),
    )
    reports = build_latest_month_report(sales, star.customers)
    shuffles = get_shuffle_columns(reports)
    assert (
        count_shuffles_with_columns(shuffles, "order_status")
        == count_shuffles_with_columns(shuffles, "order_status", "craftsman_id")
        == 1
    )
    assert not any(
        split_df.isEmpty() for split_df in joins.split_hot_keys(sales, ["customer_id"])
    )
    actual = rows_of(reports)
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert actual == rows_of(build_latest_month_report(sales, star.customers))


def test_final_lookup_deduplicates_orders_without_extra_shuffle(spark, messy):
    warehouse = Warehouse(spark, messy)
    source, (customers, craftsmen, products) = Source.of(warehouse), read_dimensions(
        warehouse
    )
    orders = resolve_order_keys(
        source,
        customers,
        build_craftsman_product_lookups(source.orders, craftsmen, products),
    )
    assert count_shuffles_with_columns(get_shuffle_columns(orders), "order_status") == 3
    actual = rows_of(orders)
    assert actual and len(actual) == len(set(actual))
