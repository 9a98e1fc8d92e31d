"""Validate sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starloom.analytics.sketches import (
    approx_active_customers,
    approx_completion_percentiles,
    approx_dominant_members,
    approx_source_overlap,
)
from starloom.plans.members import DIMENSIONS
from tests.builders import customer, write_tables
from tests.comparing import query_joined_orders, rows_of, read_table_rows


@pytest.fixture(params=["sf0.1", "messy", "empty"])
def tables(request, sample_dir) -> str:
    return (
        str(sample_dir / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    days_by_period = defaultdict(list)
    for period, value in sorted(
        query_joined_orders(tables, "report_period, days", "days IS NOT NULL"),
        key=lambda row: row[1],
    ):
        days_by_period[period].append(value)
        days_by_period["all"].append(value)
    actual = rows_of(approx_completion_percentiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (period, len(values)) for period, values in days_by_period.items()
    )
    for period, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert days_by_period[period][0] <= estimate <= days_by_period[period][-1]
            assert (
                bisect_left(days_by_period[period], estimate)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(days_by_period[period], estimate)
                >= (quantile - 0.005) * count - 1
            )


def test_active_customers_are_within_five_percent(spark, tables):
    customer_ids = defaultdict(list)
    columns = "coalesce(product_type, 'unknown'), order_created_date, customer_id"
    for category, order_date, customer_id in query_joined_orders(
        tables, columns, "order_created_date IS NOT NULL"
    ):
        customer_ids[category, order_date.year * 12 + order_date.month].append(
            customer_id
        )
    actual = rows_of(approx_active_customers(spark, tables))
    assert len(actual) == len(customer_ids)
    for category, period, orders, customers, customers_12_months in actual:
        month = int(period[:4]) * 12 + int(period[5:])
        trailing_year_ids = {
            customer_id
            for offset in range(12)
            for customer_id in customer_ids[category, month - offset]
        }
        assert orders == len(customer_ids[category, month])
        assert customers == pytest.approx(
            len(set(customer_ids[category, month])), rel=0.05, abs=2
        )
        assert customers_12_months == pytest.approx(
            len(trailing_year_ids), rel=0.05, abs=2
        )


def test_dominant_members_match_exact_counts_at_half_percent_threshold(spark, tables):
    expected = []
    for dimension in DIMENSIONS:
        ids = read_table_rows(tables, "f_order", dimension.id_column)
        counts = Counter(ids).items()
        expected += [
            (dimension.name, *member, count, len(ids))
            for member, count in counts
            if count * 200 >= len(ids)
        ]
    assert rows_of(approx_dominant_members(spark, tables)) == sorted(expected)


def assert_overlap(spark, tables):
    estimates = {
        row[0]: row[1:] for row in rows_of(approx_source_overlap(spark, tables))
    }
    assert len(estimates) == 3
    for dimension in DIMENSIONS:
        source_keys, warehouse_keys = (
            {
                key
                for key in read_table_rows(tables, table.name, *dimension.key)
                if None not in key
            }
            for table in (dimension.source, dimension.table)
        )
        source_estimate, warehouse_estimate, overlap_estimate = estimates[
            dimension.name
        ]
        assert source_estimate == pytest.approx(len(source_keys), rel=0.03, abs=2)
        assert warehouse_estimate == pytest.approx(len(warehouse_keys), rel=0.03, abs=2)
        assert abs(overlap_estimate - len(source_keys & warehouse_keys)) <= max(
            0.05 * len(source_keys | warehouse_keys), 2
        )
        assert 0 <= overlap_estimate <= min(source_estimate, warehouse_estimate)


def test_overlap_is_within_error_bounds(spark, tables):
    assert_overlap(spark, tables)


def test_overlap_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    customers = [customer(customer_id) for customer_id in range(200_000)]
    assert_overlap(
        spark,
        write_tables(
            tmp_path,
            source_customers=customers[:150_000],
            d_customer=customers[50_000:],
        ),
    )
