"""Tests for data skew handling when one key holds a third of the rows and no table is small enough to broadcast."""

import logging
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number, spark_partition_id

from starloom.catalog import JOBS
from starloom.jobs.loading import read_dimensions
from starloom.operators.ids import with_new_ids
from starloom.operators.joins import semi_join, lookup_join, salted_lookup_join
from starloom.operators.merge import merge
from starloom.operators.pruning import build_bloom_filter, build_range_filter
from starloom.operators.ranking import add_row_number_and_lag, top_per_group
from starloom.plans.delta import changed_orders
from starloom.plans.reports import preaggregate_monthly
from starloom.plans.staging import Source, find_unresolved_orders
from starloom.plans.star import Star, read_star
from starloom.session import get_broadcast_threshold, configure
from starloom.sources.warehouse import Warehouse
from tests.builders import WATERMARK
from tests.comparing import assert_matches_reference
from tests.plans import assert_scalable, each_step, get_query_plan

ROWS, MEMBERS = 240_000, 20_000


@pytest.fixture
def large(spark, settings):
    """Lower Spark's size thresholds so that a few megabytes are planned like terabytes."""
    configure(spark)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def star(spark, large) -> Star:
    id_columns = ("customer_id", "craftsman_id", "product_id")
    facts_df = spark.range(ROWS, numPartitions=16).selectExpr(
        "id AS order_id",
        *(
            f"IF(id % 3 = {i}, 0, pmod(xxhash64(id, {i}), {MEMBERS})) AS {name}"
            for i, name in enumerate(id_columns)
        ),
        "DATE '2024-01-01' AS order_created_date",
        "date_add(order_created_date, int(id % 20)) AS order_completion_date",
        "'done' AS order_status",
    )
    customers_df, craftsmen_df, product_ids_df = (
        spark.range(MEMBERS).toDF(name) for name in id_columns
    )
    products_df = product_ids_df.selectExpr(
        "*", "string(product_id % 5) AS product_type", "1.00 AS product_price"
    )
    return Star(facts_df, customers_df, craftsmen_df, products_df)


def assert_balanced(df):
    # Count every column so that column pruning does not remove the steps that compute them.
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [
        row[1]
        for row in by_partition.agg(count("*"), *map(count, df.columns)).collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 6


def test_star_join_splits_skewed_dimension_keys(star):
    assert_balanced(star.sales())
    assert_balanced(star.orders())
    assert_balanced(star.checked_facts())


def test_joins_to_aggregates_split_skewed_keys(star):
    totals_df = star.facts.groupBy("customer_id").count()
    with pytest.raises(AssertionError):
        assert_balanced(star.facts.join(totals_df, "customer_id"))
    assert_balanced(lookup_join(star.facts, totals_df, "customer_id"))
    assert_balanced(semi_join(star.facts, star.facts, ["customer_id"]))


def test_salting_splits_skewed_key_without_aqe(star, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    totals_df = star.facts.groupBy("customer_id").count()
    assert_balanced(
        salted_lookup_join(
            star.facts, totals_df, ["customer_id"], size="count", spread_by="order_id"
        )
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_balances_skewed_key_containing_null(spark, large, settings, null_safe):
    settings({"spark.sql.adaptive.enabled": "false"})
    key_exprs = {
        "buyer": expr("IF(id % 3 = 0, 0, id)"),
        "finished": expr("IF(id % 3 = 0, NULL, 1)"),
    }
    facts_df = spark.range(ROWS, numPartitions=16).withColumns(
        key_exprs | {"load": lit(1)}
    )
    source_df = spark.range(3).withColumns(key_exprs | {"load": lit(2)})
    merged_df = merge(
        facts_df,
        source_df,
        key=list(key_exprs),
        id_column="id",
        last_id=ROWS,
        null_safe=null_safe,
    )
    assert_balanced(merged_df.where("action != 'inserted'"))
    expected_counts = (
        {"updated": ROWS // 3 + 2} if null_safe else {"updated": 2, "inserted": 1}
    )
    assert (
        dict(merged_df.where("load = 2").groupBy("action").count().collect())
        == expected_counts
    )


def test_scan_filters_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = df.where("id % 100 = 0 AND abs(id) > 45000")
    for predicate, limit in (
        (build_bloom_filter(keys_df), 2000),
        (build_range_filter(keys_df, "id"), 10_000),
    ):
        assert (
            df.where(predicate).intersect(keys_df).count()
            == keys_df.count()
            <= df.where(predicate).count()
            < limit
        )
    assert df.where(
        build_bloom_filter(df.limit(0)) | build_range_filter(df.limit(0), "id")
    ).isEmpty()


def find_fact_scans(plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(r"FileScan parquet .*/f_order", line)
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("refresh_datamart", 2),
        ("refresh_monthly_datamart", 2),
        ("changed_customer_report", 2),
        ("new_customer_report", 1),
        ("rebuild_datamart", 1),
        ("rebuild_monthly_datamart", 1),
        ("monthly_customer_report", 1),
    ],
)
def test_report_joins_star_once_and_filters_fact_table_at_scan(
    spark, messy, settings, name, scans
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plans = []
    with each_step(lambda df: plans.append(get_query_plan(df))):
        result_df = JOBS[name](spark, messy)
    assert_matches_reference(JOBS[name], result_df, messy)
    assert len(find_fact_scans(plans)) == scans
    if "refresh" in name:
        assert all(
            re.search(r"Filter .*Subquery", plan)
            for plan in plans
            if find_fact_scans([plan])
        )


def test_stream_pushes_batch_customer_range_down_to_state_scan(spark, messy, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    with each_step(lambda df: plans.append(get_query_plan(df))):
        JOBS["stream_monthly_report"](spark, messy, files_per_batch=2)
    state_scans = [
        line for plan in plans[-1:] for line in plan.splitlines() if "/000001-" in line
    ]
    assert state_scans and all(
        re.search(r"PushedFilters.*OrEqual\(customer_id", line) for line in state_scans
    )


def test_quarantine_shuffles_only_candidate_orders(spark, messy, large):
    warehouse = Warehouse(spark, messy)
    plan = get_query_plan(
        find_unresolved_orders(Source.of(warehouse), *read_dimensions(warehouse))
    )
    plan_above_wide_scan = re.split(
        r"FileScan parquet \[craftsman_name#\d+,craftsman_address", plan
    )[0]
    plan_below_filter = plan_above_wide_scan.partition("Subquery")[2]
    assert plan_below_filter and not re.search(
        r"hashpartitioning\((customer|craftsman|product)", plan_below_filter
    )


def test_row_numbering_is_balanced_across_partitions(star):
    assert_balanced(with_new_ids(star.facts, "id", 0))
    assert_balanced(add_row_number_and_lag(star.facts, ["customer_id"], ["order_id"]))


def test_preaggregation_reduces_skewed_customer_to_one_row_per_category_and_duration(
    star,
):
    assert (
        preaggregate_monthly(star.sales(), "customer_id")
        .where("customer_id = 0")
        .count()
        == 5 * 20
    )


def test_top_per_group_applies_partial_limit_before_shuffle(star):
    plan = get_query_plan(
        top_per_group(star.facts, ["customer_id"], ["order_id"], keep=5)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_delta_prunes_columns_and_drops_unchanged_facts_before_shuffle(
    spark, messy, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "200b"})
    changed_df = changed_orders(read_star(spark, messy), WATERMARK).select(
        "order_id", "product_price"
    )
    formatted_plan = get_query_plan(changed_df, "formatted")
    assert formatted_plan.count("GreaterThan(load_dttm,2024-06-24T00:00)") == 3
    assert (
        "product_description" not in formatted_plan
        and "customer_address" not in formatted_plan
    )
    plan_above_fact_scan = get_query_plan(changed_df).partition(
        "FileScan parquet [order_id"
    )[0]
    assert (
        "changed_customer_id"
        in plan_above_fact_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_delta_respects_session_broadcast_threshold(spark, messy, large):
    assert "Broadcast" not in get_query_plan(
        changed_orders(read_star(spark, messy), WATERMARK)
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("100", 100), ("100b", 100), ("64MB", 2**26), ("1g", 2**30)],
)
def test_broadcast_threshold_parses_size_units(spark, settings, setting, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(spark) == size


def test_unscalable_plans_are_detected(spark):
    df = spark.range(3)
    unpartitioned_windows = [
        row_number().over(Window.orderBy("id")),
        F.sum("id").over(Window.partitionBy()),
    ]
    for unscalable_df in (
        df.join(df.toDF("other"), expr("id < other")),
        *map(df.select, unpartitioned_windows),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


def test_configure_warns_when_session_cannot_detect_skewed_partitions(
    spark, settings, caplog
):
    with caplog.at_level(logging.WARNING, "starloom"):
        configure(spark)
        assert not caplog.text
        settings({"spark.sql.shuffle.partitions": "4000"})
        configure(spark)
    assert "accurateBlockSkewedFactor" in caplog.text
