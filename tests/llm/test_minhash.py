import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from starloom.llm import minhash as minhash_module
from starloom.llm.components import find_duplicate_groups
from starloom.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from starloom.llm.neighbourhoods import tiled
from starloom.llm.queries import duplicate_documents
from tests.comparing import rows_of
from tests.llm.builders import (
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
    reference_connected_components,
    random_words,
)


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_duplicates(rows, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def make_near_duplicates(count: int, seed: int) -> list[str]:
    """Generate texts by replacing up to three words of an earlier text, so similarities straddle the threshold."""
    rng = random.Random(seed)
    texts = [random_words(seed, 130)]
    for variant_id in range(count):
        edit_positions = rng.sample(range(130), rng.randint(1, 3))
        texts.append(
            [
                f"new{variant_id}" if i in edit_positions else word
                for i, word in enumerate(rng.choice(texts[:40]))
            ]
        )
    return [" ".join(words) for words in texts]


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    input_dir = sample_dir / "sf0.01"
    expected = brute_force_duplicates(
        read_sample_rows(input_dir, "documents", "doc_id", "text"), 85
    )
    assert rows_of(duplicate_documents(spark, str(input_dir))) == expected
    assert sum(not kept for *_, kept in expected) > 20


@pytest.mark.parametrize("block_docs", [1000, 7])
def test_finds_all_duplicates_in_skewed_buckets(spark, block_docs):
    templated_texts = [
        f"{random_text(1, 100)} {random_text(seed, 8 + seed % 9)}"
        for seed in range(100, 190)
    ]
    texts = [
        *make_near_duplicates(150, seed=2),
        *templated_texts,
        *[random_text(3)] * 30,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result_df = near_duplicates(
        make_documents_df(spark, rows), MinHash(0.85), block_docs
    )
    assert rows_of(result_df) == brute_force_duplicates(rows, 85)


def test_texts_that_only_share_a_template_are_not_compared_across_blocks(
    spark, monkeypatch
):
    tiled_row_counts = []
    monkeypatch.setattr(
        minhash_module,
        "tiled",
        lambda df, position: tiled_row_counts.append(df.count()) or tiled(df, position),
    )
    rows = [
        (seed, f"{random_text(0, 100)} {random_text(seed, 12)}")
        for seed in range(1, 200)
    ]
    assert rows_of(
        near_duplicates(make_documents_df(spark, rows), MinHash(0.85), block_docs=20)
    ) == brute_force_duplicates(rows, 85)
    assert tiled_row_counts == [0]


def test_threshold_is_exact_and_case_folding_and_splitting_are_ascii_only(spark):
    base_words = random_words(1, 24)
    long_doc_words = random_words(2, 200_000)
    texts = [
        " ".join(base_words),
        " ".join(base_words[:21]),
        " ".join(random_words(3, 24)),
        " ".join(random_words(3, 24)[:20]),
    ]
    texts += [
        "One\tTWO\r\n three ",
        "one two\x0b\x0cthree",
        "one two",
        "É b",
        "é b",
        "a b",
        "a b",
        "x " * 999,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_doc_words),
                " ".join(long_doc_words[20_000:]),
                " ".join(long_doc_words[:100_000]),
            ]
        )
    )
    actual = rows_of(near_duplicates(make_documents_df(spark, rows), MinHash(0.85)))
    assert actual == brute_force_duplicates(rows, 85)
    assert [doc_id for doc_id, *_, kept in actual if not kept] == [1, 5, 13]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(1)),
        (4, random_text(1)),
        (4, random_text(1)),
        (5, random_text(1)),
    ]
    rows += [
        (6, random_text(2)),
        (7, random_text(2)),
        (7, random_text(3)),
        (8, random_text(3)),
    ]
    docs_df = make_documents_df(spark, rows)
    assert rows_of(near_duplicates(docs_df), "doc_id", "component_id", "kept") == [
        (None, None, True),
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4)),
        (5, 4, False),
        (6, 6, True),
        *((doc_id, 6, False) for doc_id in (7, 7, 8)),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (3,), (4,), (6,)]


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, estimates = MinHash(0.85), []
    for seed in range(200):
        words = random_words(seed, 104)
        left, right = minhash.signatures(
            minhash.sets(pa.array([" ".join(words), " ".join(words[:89])]))
        )
        estimates.append((left == right).mean())
    assert sum(estimates) / len(estimates) == pytest.approx(0.85, abs=0.01)
    assert min(estimates) > 0.72


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_connected_components_of_shuffled_chain_and_hub_with_highest_id(
    spark, settings, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 2500)),
        (5000, 5000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    groups_df = find_duplicate_groups(
        make_df(spark, [*edges, (None, 7000)], "one long, other long")
    )
    assert rows_of(groups_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
