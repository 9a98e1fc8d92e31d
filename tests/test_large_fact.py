"""Test the columns and sort order in the last two shuffles of a fact table merge."""

import re

from starloom.jobs.merges import merge_orders_null_safe
from starloom.operators.ids import with_new_ids
from tests.comparing import assert_matches_reference
from tests.plans import each_step, get_query_plan
from tests.test_shuffles import get_shuffle_columns


def test_new_rows_are_shuffled_without_hash_column(spark):
    assert get_shuffle_columns(
        with_new_ids(spark.range(100).toDF("buyer"), "id", 0)
    ) == [{"buyer", "_lane"}]


def test_facts_are_sorted_before_repartitioning_by_month(spark, messy):
    plans = []
    with each_step(lambda df: plans.append(get_query_plan(df))):
        result = merge_orders_null_safe(spark, messy)
    assert assert_matches_reference(merge_orders_null_safe, result, messy)
    assert re.search(
        r"Exchange hashpartitioning\(month.*\n.*Project.*\n.*Sort \[order_created_date",
        "".join(plans),
    )
