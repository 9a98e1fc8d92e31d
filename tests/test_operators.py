"""Validate the operators against brute-force reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, lit

from starloom.operators import similarity
from starloom.operators.components import connected_components
from starloom.operators.ids import with_new_ids
from starloom.operators.merge import merge
from starloom.operators.ranking import add_row_number_and_lag, compute_running_totals
from starloom.operators.similarity import find_similar_pairs
from starloom.session import checkpoint
from tests.comparing import rows_of


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS value")
    rows_with_ids = rows_of(with_new_ids(df, "id", 2**40))
    ids = [row[0] for row in rows_with_ids]
    assert len(set(ids)) == 5000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 10_000
    assert (
        rows_of(with_new_ids(df.repartition(3).orderBy(desc("value")), "id", 2**40))
        == rows_with_ids
    )


@pytest.mark.parametrize(
    ("options", "old_rows", "new_rows"),
    [
        (
            {},
            ["updated", "updated", "updated", "kept", "kept"],
            [(None, "y"), ("d", "y")],
        ),
        (
            {"null_safe": True},
            ["updated", "updated", "updated", "kept", "updated"],
            [("d", "y")],
        ),
        (
            {"unless_equal": ["value"]},
            ["updated", "updated", "kept", "kept", "kept"],
            [(None, "y"), ("d", "y")],
        ),
    ],
)
def test_merge(spark, options, old_rows, new_rows):
    target_rows = [
        (1, "a", "x"),
        (2, "a", "x"),
        (3, "b", "x"),
        (4, "c", "x"),
        (5, None, "x"),
    ]
    source_values = {"a": None, "b": "x", "d": "y", None: "y"}
    target = spark.createDataFrame(target_rows, "id bigint, key string, value string")
    source = spark.createDataFrame(source_values.items(), "key string, value string")
    merged = merge(target, source, key=["key"], id_column="id", last_id=9, **options)
    assert rows_of(merged.where("id <= 9")) == [
        (row_id, key, source_values[key] if action == "updated" else value, action)
        for (row_id, key, value), action in zip(target_rows, old_rows)
    ]
    assert rows_of(merged.where("id > 9"), "key", "value", "action") == [
        (*row, "inserted") for row in new_rows
    ]


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**22), 10**22)).scaleb(-2) for _ in range(300)]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "place int, amount decimal(25,2)"
    )
    totals = compute_running_totals(
        df, ["place"], position=lit(1), so_far=col("amount")
    )
    assert rows_of(totals.rows, "position", "so_far") == list(
        enumerate(accumulate(amounts), start=1)
    )
    assert totals.grand_totals == {"position": 300, "so_far": sum(amounts)}


def test_row_number_and_lag_handle_groups_spanning_partitions(spark, many_slices):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice([0, 0, 0, position % 40]), position, rng.choice([None, position]))
        for position in range(400)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        expected += [
            (*row, index + 1, group_rows[index - 1][2] if index else None)
            for index, row in enumerate(group_rows)
        ]
    df = spark.createDataFrame(rows, "team int, place int, value int")
    assert (
        rows_of(add_row_number_and_lag(df, ["team"], ["place"], previous=["value"]))
        == expected
    )


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, node) for node in range(300, 600))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert rows_of(actual) == reference_connected_components(edges)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("pairs_per_row", [2, 1000])
def test_block_splitting_preserves_all_similar_pairs(spark, pairs_per_row):
    rng = random.Random(4)
    alphabet = "abé\U0001f9f6"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(2)]
        for _ in range(25)
    ]
    left, right = (
        {
            (rng.randrange(2), *map(add_typos, rng.choice(base_records)))
            for _ in range(150)
        }
        for _ in range(2)
    )
    expected = sorted(
        (day, name, email, other_name, other_email, *distances)
        for day, name, email in left
        for other_day, other_name, other_email in right
        if day == other_day
        if max(
            distances := (
                edit_distance(name, other_name),
                edit_distance(email, other_email),
            )
        )
        <= 2
    )
    input_dfs = (
        spark.createDataFrame(rows, "day int, name string, email string")
        for rows in (left, right)
    )
    assert len(expected) > 100
    assert (
        rows_of(
            find_similar_pairs(*input_dfs, ["day"], ["name", "email"], pairs_per_row)
        )
        == expected
    )


def test_blocking_entries_scale_near_linearly_for_templated_names(spark, monkeypatch):
    def count_entries(row_count: int) -> int:
        checkpoints = []
        monkeypatch.setattr(
            similarity,
            "checkpoint",
            lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
        )
        customers = spark.range(row_count).selectExpr(
            "id", "0 AS day", "'customer ' || left(md5(string(id)), 8) AS name"
        )
        customers = customers.selectExpr("*", "name || '@mail.test' AS email")
        find_similar_pairs(
            customers.where("id % 2 = 0"),
            customers.where("id % 2 = 1"),
            ["day"],
            ["name", "email"],
        )
        return sum(df.count() for df in checkpoints)

    assert count_entries(30_000) < min(20 * count_entries(3000), 6 * 30_000)
