import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm.decontamination import (
    HammingIndex,
    OverlapConfig,
    find_benchmark_matches,
    detect_contamination,
    decontaminate,
    cumulative_bit_counts,
    compute_simhashes,
)
from starloom.llm.queries import benchmark_contamination
from tests.comparing import rows_of
from tests.llm.builders import (
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
    random_words,
)


def make_benchmark_df(spark, rows):
    return with_colliding_columns(make_df(spark, rows, "item_id long, text string"))


def reference_shingles(text: str) -> list[tuple]:
    tokens = re.sub(r"[^\w\s]|_", "", text.lower()).split()
    return list(zip(*(tokens[offset:] for offset in range(5))))


def brute_force_contamination(docs, items) -> dict[tuple[int, int], float]:
    """Return the best window similarity for each (document, benchmark item) pair that scores at least 0.8."""
    shingles_by_item = {
        item_id: Counter(reference_shingles(text)) for item_id, text in items
    }
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def compute_weight(shingle_counts: Counter) -> float:
        return sum(
            count / item_frequency[shingle] for shingle, count in shingle_counts.items()
        )

    similarities = {}
    for doc_id, text in docs:
        doc_shingles = reference_shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            windows = (
                Counter(doc_shingles[i : i + item_shingles.total()])
                for i, shingle in enumerate(doc_shingles)
                if shingle in item_shingles
            )
            max_overlap = max(
                (compute_weight(item_shingles & window) for window in windows),
                default=0,
            )
            similarities[doc_id, item_id] = round(
                max_overlap / compute_weight(item_shingles), 9
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def matches(
    spark, docs, items, overlap: OverlapConfig = OverlapConfig()
) -> dict[tuple[int, int], float]:
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs),
        col("doc_id"),
        make_benchmark_df(spark, items),
        overlap,
    )
    return {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity in matches_df.collect()
    }


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    data_dir = sample_dir / "sf0.01"
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    match_counts = Counter(
        doc_id
        for doc_id, _ in brute_force_contamination(
            docs, read_sample_rows(data_dir, "benchmark", "item_id", "text")
        )
    )
    actual = rows_of(
        benchmark_contamination(spark, str(data_dir)),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert match_counts and actual == sorted(
        (doc_id, doc_id in match_counts, match_counts[doc_id]) for doc_id, _ in docs
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(radius=0), OverlapConfig(index_bytes=9000)]
)
def test_detects_exact_copies_at_any_length_and_offset(spark, overlap):
    items = [
        (length, random_text(length, length)) for length in (*range(5, 70), 300, 700)
    ]
    docs = [
        (100 * length + offset, f"{random_text(offset, offset)} {text}")
        for length, text in items
        for offset in (0, 1, 2, 3)
    ]
    assert matches(spark, docs, items, overlap) == {
        (doc_id, doc_id // 100): 1.0 for doc_id, _ in docs
    }


def test_detects_edited_copies_with_exact_similarity(spark):
    rng = random.Random(0)
    template = random_text(0, 12)
    items = [
        (seed, f"{template} {random_text(seed, 20 + seed)}") for seed in range(1, 60)
    ]
    items.append((60, " ".join(random_words(60, 9) * 4)))
    docs = [(-1, f"{template} {random_text(999)}")]
    for doc_id in range(600):
        words = rng.choice(items)[1].split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 2)
        docs.append(
            (
                doc_id,
                f"{random_text(1000 + doc_id, doc_id % 30)} {' '.join(words)} {random_text(2000 + doc_id, 9)}",
            )
        )
    actual = matches(spark, docs, items)
    expected = brute_force_contamination(docs, items)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.95 * len(expected) > 300
    assert actual.keys() == expected.keys()


@pytest.mark.parametrize("overlap", [OverlapConfig(), OverlapConfig(radius=0)])
def test_detects_partial_reordered_and_template_stripped_copies(spark, overlap):
    # The benchmark items and their modified copies are synthetic.
    rng = random.Random(1)
    template = random_text(0, 40)
    bodies = {seed: random_words(seed, 8 + seed) for seed in range(1, 60)} | {
        60: rng.choices(["yes", "no"], k=50)
    }
    items = [
        (seed, " ".join([template] * (seed % 2) + body))
        for seed, body in bodies.items()
    ]
    copies = [template.split()]
    for body in bodies.values():
        split_index = rng.randrange(len(body))
        head = body[:split_index]
        tail = body[split_index:]
        copies += [
            body,
            body[len(body) // 7 :],
            head + ["changed"] + tail[1:],
            head + tail[3:],
            tail + head,
        ]
    docs = [
        (
            n,
            " ".join(
                random_words(1000 + n, n % 11) + copy + random_words(2000 + n, n % 3)
            ),
        )
        for n, copy in enumerate(copies)
    ]
    expected = brute_force_contamination(docs, items)
    assert len(expected) > 150
    assert matches(spark, docs, items, overlap) == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    item_text = random_text(1, 20)
    other_text = random_text(2, 20)
    unmatchable_items = [(8, None), (9, ""), (10, "too short")]
    items = make_benchmark_df(
        spark,
        [
            (7, item_text),
            (7, item_text),
            (11, item_text),
            (3, f"{item_text}!"),
            (None, other_text),
            *unmatchable_items,
        ],
    )
    uppercase_text = ", ".join(item_text.upper().split())
    halves = [
        (5, " ".join(item_text.split()[:10])),
        (6, " ".join(item_text.split()[10:])),
    ]
    rows = [
        (None, other_text),
        (1, None),
        (2, "too short"),
        (3, uppercase_text),
        (3, uppercase_text),
        (3, ""),
        *halves,
    ]
    docs = make_documents_df(
        spark, [*rows, (7, f"{random_text(3, 200_000)} {item_text}")]
    ).coalesce(1)
    uncontaminated = (False, 0, None, 0.0)
    assert rows_of(detect_contamination(docs, items)) == [
        (None, True, 1, None, 1.0),
        *((doc_id, *uncontaminated) for doc_id in (1, 2)),
        (3, True, 2, 3, 1.0),
        *((doc_id, *uncontaminated) for doc_id in (5, 6)),
        (7, True, 2, 3, 1.0),
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert rows_of(clean_docs, "doc_id", "text") == [
        (1, None),
        (2, "too short"),
        (3, ""),
        *halves,
    ]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, random_text(1))]),
        ).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, random_text(1)), (2, None)]),
            make_benchmark_df(spark, []),
        ).count()
        == 2
    )


@pytest.mark.parametrize("table_entries", [0, 2**20])
@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius, table_entries):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
            ).tolist(),
        )
    )
    assert HammingIndex(fingerprints, radius, table_entries).search(queries) == expected


def test_large_hamming_index_uses_bounded_memory_per_fingerprint():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=200_000, dtype=np.uint64
    )
    tracemalloc.start()
    actual = HammingIndex(fingerprints, radius=11).search(
        fingerprints[:50] ^ np.uint64(0x0007_0007_0007_0003)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual >= {(i, i) for i in range(50)} and peak_bytes < 64 * len(fingerprints)


@pytest.mark.parametrize("width", [1, 8, 255, 300])
def test_simhash_is_bitwise_majority_of_features(width):
    features = np.random.default_rng(0).integers(
        2**64, size=1500, dtype=np.uint64
    ) | np.uint64(0xFF00)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + width].sum(axis=0) > width
        for start in range(0, 1501 - width, 7)
    ]
    assert (
        compute_simhashes(cumulative_bit_counts(features, width), width, 7).tobytes()
        == np.packbits(majority_bits).tobytes()
    )
