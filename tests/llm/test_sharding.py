import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, create_map, length, lit

from starloom.llm.queries import document_shards
from starloom.llm.sharding import assign_shards, write_shards
from tests.comparing import rows_of
from tests.llm.builders import make_documents_df, read_sample_rows


def shard_by_text(docs_df, num_shards: int, **kwargs):
    return assign_shards(
        docs_df, num_shards, group=col("text"), size=length("text"), **kwargs
    )


def get_shard_loads(assignments: list[tuple]) -> list[int]:
    """Return sorted shard loads for (group, size, shard, slot) rows, asserting unsplit groups and contiguous slots."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for group, size, shard, slot in assignments:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_group[group].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(loads.values())


def brute_force_shard_loads(assignments: list[tuple], num_shards: int) -> list[int]:
    group_sizes, loads = Counter(), [0] * num_shards
    for group, size, *_ in assignments:
        group_sizes[group] += size
    for _, size in group_sizes.most_common():
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def test_sample_shard_loads_match_greedy_reference(spark, sample_dir):
    input_dir = sample_dir / "sf0.01"
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(input_dir, "documents", "doc_id", "text")
    }
    rows = rows_of(document_shards(spark, str(input_dir)))
    expected_metadata = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert [row[:4] for row in rows] == expected_metadata
    assignments = [
        (texts[doc_id], size, shard, slot)
        for doc_id, size, _, _, shard, slot, _ in rows
    ]
    assert get_shard_loads(assignments) == brute_force_shard_loads(assignments, 24)


def test_parallel_assignment_balances_skewed_groups_regardless_of_input_order(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "x" * int(rng.expovariate(0.01)) for i in range(6000)] + [
        "y" * 50
    ] * 3000
    docs_df = make_documents_df(spark, enumerate(texts))
    assignments, repartitioned_assignments = (
        rows_of(
            shard_by_text(df, 4, lane_groups=400),
            "row.doc_id",
            "row.text",
            "size",
            "shard",
            "slot",
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    loads = get_shard_loads([row[1:] for row in assignments])
    assert assignments == repartitioned_assignments and len(assignments) == len(texts)
    assert len(loads) == 4 and loads[-1] - loads[0] < 0.001 * loads[0]


def test_edge_case_rows_are_written_in_order(spark, output):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "ab"),
        (4, "cd"),
        (4, "cd"),
        (5, "z" * 1_000_000),
    ]
    sharded_df = shard_by_text(make_documents_df(spark, rows), 3)
    assert get_shard_loads(
        rows_of(sharded_df, "row.text", "size", "shard", "slot")
    ) == [2, 4, 1_000_000]
    write_shards(sharded_df, output)
    assert rows_of(spark.read.parquet(output), "shard", "slot", "row") == rows_of(
        sharded_df, "shard", "slot", "row"
    )
    assert Counter(rows_of(sharded_df, "row.doc_id", "row.text")) == Counter(rows)


def test_preserves_non_orderable_columns(spark):
    rows = [(1, "ab"), (2, "ab"), (3, "cde")]
    docs_df = make_documents_df(spark, rows).withColumn(
        "headers", create_map(lit("title"), "text")
    )
    assignments = rows_of(
        shard_by_text(docs_df, 2),
        "row.doc_id",
        "row.headers.title",
        "size",
        "shard",
        "slot",
    )
    assert [row[:2] for row in assignments] == rows and get_shard_loads(
        [row[1:] for row in assignments]
    ) == [3, 4]


def test_handles_empty_input(spark):
    assert shard_by_text(make_documents_df(spark, []), 3).collect() == []
