"""Tests that large loads avoid unnecessary shuffles without changing their results."""

import re

import pytest
from pyspark.sql.functions import broadcast, col, least, lit

from starloom.catalog import JOBS
from starloom.jobs import retries
from starloom.jobs.loading import QUARANTINED_ORDERS, read_dimensions
from starloom.operators import codes
from starloom.operators.merge import merge
from starloom.plans import staging
from starloom.session import measured
from starloom.sources.warehouse import TRIAL_RUN_TIME, Warehouse
from tests.comparing import assert_matches_reference, rows_of
from tests.plans import each_step, get_query_plan


@pytest.fixture(autouse=True)
def no_table_is_small(settings, monkeypatch):
    """Broadcast only the narrow intermediate results that a load materializes, such as unresolved keys."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (staging, retries):
        monkeypatch.setattr(module, "measured", lambda df: broadcast(measured(df)))


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's query plan."""
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)",
        get_query_plan(df, "formatted"),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]


def get_job_shuffles(spark, job_name: str, input_dir: str) -> list[set[str]]:
    """Run a job, check its result against the reference and return the input columns of each shuffle."""
    shuffles = []
    with each_step(lambda df: shuffles.extend(get_shuffle_columns(df))):
        result_df = JOBS[job_name](spark, input_dir)
    shuffles += get_shuffle_columns(result_df)
    assert assert_matches_reference(JOBS[job_name], result_df, input_dir) and shuffles
    return shuffles


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(shuffle.issuperset(columns) for shuffle in shuffles)


def test_retry_shuffles_text_columns_only_to_load_hold_and_release_orders(spark, messy):
    assert (
        count_shuffles_with_columns(
            get_job_shuffles(spark, "retry_quarantined_orders", messy),
            "product_description",
            "order_status",
        )
        == 3
    )


def test_keys_remain_distinct_on_hash_collision(spark, monkeypatch):
    for module in (codes, staging):
        monkeypatch.setattr(module, "key_hash", lambda key: least(col("id"), lit(2)))
    keys_df = spark.range(4)
    code, lookup_df = codes.encode_keys(
        keys_df, ["id"], "code", col("id").alias("value")
    )
    assert rows_of(
        keys_df.withColumn("code", code).join(lookup_df, "code"), "id", "value"
    ) == [(n, n) for n in range(4)]
    assert rows_of(staging.deduplicate_stored_rows(keys_df.union(spark.range(1)))) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_source_to_datamart_looks_up_orders_without_shuffling_text_columns(
    spark, messy
):
    non_quarantine_shuffles = [
        shuffle
        for shuffle in get_job_shuffles(spark, "source_to_datamart", messy)
        if "reason" not in shuffle
    ]
    assert not count_shuffles_with_columns(
        non_quarantine_shuffles, "product_description", "order_status"
    )
    assert not count_shuffles_with_columns(
        non_quarantine_shuffles, "craftsman_email", "order_status"
    )


def test_onboarding_shuffles_facts_with_text_columns_only_once(spark, messy):
    fact_shuffles = [
        shuffle
        for shuffle in get_job_shuffles(spark, "onboard_source", messy)
        if "previous_id" in shuffle
    ]
    assert (
        len(fact_shuffles) == 2
        and count_shuffles_with_columns(fact_shuffles, "customer_name") == 1
        and not count_shuffles_with_columns(fact_shuffles, "product_name")
    )


def test_repeatable_load_shuffles_text_columns_only_for_quarantined_orders(
    spark, messy
):
    shuffles = get_job_shuffles(spark, "onboard_source_repeatable", messy)
    assert (
        count_shuffles_with_columns(shuffles, "product_description", "order_status")
        == count_shuffles_with_columns(shuffles, "reason")
        == 2
    )
    assert not count_shuffles_with_columns(shuffles, "other_order_status")


def test_streamed_orders_join_product_text_columns_after_last_shuffle(spark, messy):
    shuffles = get_job_shuffles(spark, "stream_onboard_orders", messy)
    assert (
        count_shuffles_with_columns(shuffles, "product_description", "order_status")
        == count_shuffles_with_columns(shuffles, "reason")
        == 1
    )


def test_datamart_stream_shuffles_text_columns_only_for_quarantined_orders(
    spark, messy
):
    assert (
        count_shuffles_with_columns(
            get_job_shuffles(spark, "stream_source_to_datamart", messy),
            "product_description",
            "order_status",
        )
        == 1
    )


def test_product_ranking_does_not_shuffle_customer_ids_with_categories(spark, messy):
    assert not count_shuffles_with_columns(
        get_job_shuffles(spark, "top_products_per_category", messy),
        "product_type",
        "customer_id",
    )


def test_order_reconciliation_does_not_shuffle_text_columns(spark, messy):
    shuffles = get_job_shuffles(spark, "source_warehouse_reconciliation", messy)
    for text_column in ("customer_email", "craftsman_email", "product_description"):
        assert not count_shuffles_with_columns(shuffles, text_column, "order_status")


@pytest.mark.parametrize("null_safe", [False, True])
def test_large_merge_shuffles_each_side_once(spark, settings, null_safe):
    settings({"spark.sql.adaptive.enabled": "false"})
    target_df = measured(
        spark.range(9000).selectExpr(
            "id", "nullif(IF(id % 3 = 0, 0, id), 1) AS buyer", "1 AS load"
        )
    )
    source_df = measured(
        spark.range(1).selectExpr(
            "explode(array(NULL, 0L, 2L, 3L)) AS buyer", "2 AS load"
        )
    )
    merged_df = merge(
        target_df,
        source_df,
        key=["buyer"],
        id_column="id",
        last_id=9000,
        null_safe=null_safe,
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(.*_salt", get_query_plan(merged_df)
            )
        )
        == 2
    )
    expected_counts = (
        {"updated": 3002, "inserted": 1}
        if null_safe
        else {"updated": 3001, "inserted": 2}
    )
    assert (
        dict(merged_df.where("load = 2").groupBy("action").count().collect())
        == expected_counts
    )


def test_unresolved_orders_get_same_reasons_without_joining_full_dimensions(
    spark, messy, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = Warehouse(spark, messy)
    unresolved_df = staging.find_unresolved_orders(
        staging.Source.of(warehouse), *read_dimensions(warehouse)
    )
    assert not re.search(
        r"d_(customer|craftsman|product)\.parquet", get_query_plan(unresolved_df)
    )
    actual = rows_of(unresolved_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    expected = rows_of(
        staging.find_unresolved_orders(
            staging.Source.of(warehouse), *read_dimensions(warehouse)
        )
    )
    assert actual and actual == expected


def test_unresolved_order_deduplication_shuffles_only_potential_duplicates(
    spark, messy, output, monkeypatch
):
    warehouse = Warehouse(spark, messy)
    expected_df = staging.find_unresolved_orders(
        staging.Source.of(warehouse), *read_dimensions(warehouse)
    )
    shuffled_counts = []
    original_deduplicate = staging.without_repeats

    def deduplicate_spy(df):
        shuffled_counts.append(df.count())
        return original_deduplicate(df)

    monkeypatch.setattr(staging, "without_repeats", deduplicate_spy)
    assert assert_matches_reference(
        JOBS["merge_orders"],
        JOBS["merge_orders"](spark, messy, output, TRIAL_RUN_TIME),
        messy,
    )
    quarantined_rows = rows_of(
        Warehouse(spark, messy, output).read(QUARANTINED_ORDERS), *expected_df.columns
    )
    assert quarantined_rows == rows_of(expected_df)
    assert (
        0 < sum(shuffled_counts) < sum(row_count for *_, row_count in quarantined_rows)
    )
