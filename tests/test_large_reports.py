"""Test shuffle counts and join input sizes when building and publishing monthly reports at scale."""

import pytest
from pyspark.sql.functions import count_distinct

from starloom.operators import joins, merge
from starloom.plans.reports import materialize_sales, build_monthly_report
from starloom.plans.star import read_star
from starloom.session import measured
from tests.comparing import rows_of
from tests.test_shuffles import count_shuffles_with_columns, get_shuffle_columns


@pytest.fixture(autouse=True)
def no_table_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_monthly_report_shuffles_non_skewed_orders_once(
    spark, messy, settings, monkeypatch
):
    star = read_star(spark, messy).dated()
    sales = materialize_sales(star.sales())
    monkeypatch.setattr(
        joins,
        "ROWS_PER_SALT",
        sales.count() // sales.select("customer_id").distinct().count(),
    )
    reports = build_monthly_report(sales, star.customers)
    assert (
        count_shuffles_with_columns(get_shuffle_columns(reports), "order_status") == 1
    )
    assert not any(
        split_df.isEmpty() for split_df in joins.split_hot_keys(sales, ["customer_id"])
    )
    actual = rows_of(reports)
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert actual == rows_of(build_monthly_report(sales, star.customers))


@pytest.mark.parametrize("null_safe", [False, True])
def test_most_source_rows_bypass_join_when_target_is_much_smaller(
    spark, monkeypatch, null_safe
):
    join_input_counts = []

    def spy_salt_frequent_keys(table_df, batch_df, *args):
        join_input_counts.append(batch_df.count())
        return joins.salt_frequent_keys(table_df, batch_df, *args)

    monkeypatch.setattr(merge, "salt_frequent_keys", spy_salt_frequent_keys)
    target = measured(
        spark.range(0, 100, 1, 1).selectExpr(
            "id", "nullif(id, 1) AS buyer", "1 AS load"
        )
    )
    source = measured(
        spark.range(20_000).selectExpr("nullif(id, 2) AS buyer", "2 AS load")
    )
    merged = merge.merge(
        target, source, key=["buyer"], id_column="id", last_id=100, null_safe=null_safe
    )
    updated_count = 99 if null_safe else 98
    action_counts = dict(merged.groupBy("action").agg(count_distinct("id")).collect())
    assert action_counts == {
        "updated": updated_count,
        "kept": 100 - updated_count,
        "inserted": 20_000 - updated_count,
    }
    assert updated_count <= sum(join_input_counts) < 1000
