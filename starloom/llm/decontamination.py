"""Detect benchmark items in documents using SimHash candidates verified by weighted shingle overlap.

An edited copy can only reach the threshold if it keeps a contiguous run of the item's words intact.
The index stores fingerprints of item windows of that length, and document windows may start at any
word. Every copy that would pass verification is therefore a candidate, regardless of the Hamming radius.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    md5,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.llm.expressions import sanitize_text
from starloom.llm.words import (
    hash_words,
    slice_batches,
    hash_shingles,
    hash_words_per_text,
)
from starloom.operators.joins import filter_by_ids, lookup_join
from starloom.session import measured

# Fingerprints use word bigrams. Unigrams would make all prose in the same language look alike.
FEATURE_WORDS = 2
_BLOCKS, _BLOCK_BITS = 4, 16
_SLICE_BYTES = 2**18
_WINDOW_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**16
_ROUNDING_DIGITS = 9
_MATCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "item_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria and search settings for benchmark overlap.

    A document contains an item if any window of the item's length covers at least ``threshold`` of the
    item's total shingle weight. Each shingle is weighted by the inverse of the number of distinct items
    containing it, which downweights shared templates. ``radius`` is a Hamming distance out of 64 bits.
    A benchmark larger than ``index_bytes`` is split into shards of about that size, with one scan per shard.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    index_bytes: int = 2**23


class HammingIndex:
    """Multi-index hashing for radius search (Norouzi et al., "Fast Search in Hamming Space", 2012).

    Two fingerprints within the radius differ by at most a quarter of it in at least one of their four
    blocks. Each block's table stores a fingerprint under every value within that distance, provided this
    takes at most ``max_table_entries``. A larger index stores each fingerprint once and probes the nearby
    values at query time instead, which finds the same pairs in a hundredth of the memory.
    """

    def __init__(
        self, fingerprints: np.ndarray, radius: int, max_table_entries: int = 2**20
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_counts = range(radius // _BLOCKS + 1)
        masks = [
            sum(1 << bit for bit in bits)
            for count in flip_counts
            for bits in combinations(range(_BLOCK_BITS), count)
        ]
        mask_sets = (
            (masks, [0])
            if len(fingerprints) * len(masks) <= max_table_entries
            else ([0], masks)
        )
        stored_flips, self._query_flips = (
            np.array(flips, np.uint16) for flips in mask_sets
        )
        self._tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            keys = (block[:, None] ^ stored_flips).ravel()
            counts = np.bincount(keys, minlength=2**_BLOCK_BITS).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(stored_flips)).astype(
                np.int32
            )
            candidate_counts = sum(
                counts[np.arange(len(counts)) ^ flip] for flip in self._query_flips
            )
            self._tables.append(
                (counts, np.cumsum(counts, dtype=np.int32), entries, candidate_counts)
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        blocks = queries.view(np.uint16).reshape(-1, _BLOCKS).T
        for block, (counts, ends, entries, candidate_counts) in zip(
            blocks, self._tables
        ):
            pair_counts = candidate_counts[block]
            cost = pair_counts.sum() + len(queries) * len(self._query_flips)
            for query_indices in np.array_split(
                np.flatnonzero(pair_counts), cost // _PAIR_BATCH_SIZE + 1
            ):
                keys = (
                    (block[query_indices, None] ^ self._query_flips)
                    .ravel()
                    .astype(np.intp)
                )
                sizes = counts[keys]
                candidate_indices = entries[
                    np.repeat(ends[keys] - np.cumsum(sizes), sizes)
                    + np.arange(sizes.sum())
                ]
                query_indices = np.repeat(query_indices, pair_counts[query_indices])
                in_radius = (
                    np.bitwise_count(
                        queries[query_indices]
                        ^ self._fingerprints.take(candidate_indices)
                    )
                    <= self._radius
                )
                matches.update(
                    zip(
                        query_indices[in_radius].tolist(),
                        candidate_indices[in_radius].tolist(),
                    )
                )
        return matches


def cumulative_bit_counts(features: np.ndarray, max_width: int) -> np.ndarray:
    """Compute prefix sums over the features for each of the 64 bit positions.

    Counters use the smallest dtype that fits ``max_width`` and are summed packed into machine words.
    Overflow from one counter into the next cancels out when two prefix sums are subtracted.
    """
    bits = np.unpackbits(
        np.concatenate([np.zeros(1, np.uint64), features]).view(np.uint8)
    ).reshape(-1, 64)
    counters = bits.astype(np.min_scalar_type(max_width), copy=False)
    np.cumsum(counters.view(np.uint64), axis=0, out=counters.view(np.uint64))
    return counters


def compute_simhashes(prefix_counts: np.ndarray, width: int, stride: int) -> np.ndarray:
    """Compute the SimHash of each window of ``width`` features, advancing by ``stride``."""
    packed = prefix_counts.view(np.uint64)
    end_counts = packed[width::stride]
    counts = (end_counts - packed[::stride][: len(end_counts)]).view(
        prefix_counts.dtype
    )
    return np.packbits(counts > width // 2).view(np.uint64)


def select_signature_windows(
    words: np.ndarray, weights: np.ndarray, config: OverlapConfig
) -> tuple[int, np.ndarray]:
    """Return the width (in features) and start offsets of item windows such that every copy keeps one intact.

    ``weights`` are the item's normalized shingle weights, in order. The lowest-weight shingles, such as a template's,
    are assumed present up to half the threshold, so a template alone does not make all its items candidates. A copy
    needs a minimum number of the other shingles, and its remaining positions limit how many runs those can form.
    """
    sorted_weights = np.sort(weights)
    is_high_weight = (
        weights
        >= sorted_weights[
            np.searchsorted(np.cumsum(sorted_weights)[:-1], config.threshold / 2)
        ]
    )
    required_weight = (
        config.threshold - weights[~is_high_weight].sum() - 10**-_ROUNDING_DIGITS
    )
    min_shingles = (
        int(np.searchsorted(np.cumsum(sorted_weights[::-1])[:-1], required_weight)) + 1
    )
    run_length = math.ceil(min_shingles / (len(weights) - min_shingles + 1))
    # If the overlap between two shingles repeats, shingles adjacent in a copy need not be adjacent in the item.
    overlap_hashes = hash_shingles(words, config.shingle_words - 1)
    if len(np.unique(overlap_hashes)) < len(overlap_hashes):
        run_length = 1
    starts = np.flatnonzero(sliding_window_view(is_high_weight, run_length).all(axis=1))
    return run_length + config.shingle_words - FEATURE_WORDS, starts


def compute_window_fingerprints(
    features: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute the fingerprint of the window of ``width`` features at each start offset."""
    window_features = features[starts[:, None] + np.arange(width)].ravel()
    return compute_simhashes(
        cumulative_bit_counts(window_features, width), width, width
    )


class BenchmarkIndex:
    """Index of the fingerprints and shingle weights of one benchmark shard, built in each task."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self._overlap = config
        self._item_ids = items["item_id"].to_pylist()
        self._shingles, self._weights = [], []
        entries_by_width = defaultdict(list)
        for item_idx, words in enumerate(
            hash_words_per_text(items["text"].combine_chunks(), bare=True)
        ):
            item_shingles = hash_shingles(words, config.shingle_words).view(np.int64)
            frequencies = dict(items["shared"][item_idx].as_py() or [])
            weights = np.array(
                [1 / frequencies.get(shingle, 1) for shingle in item_shingles.tolist()]
            )
            weights /= weights.sum()
            order = np.argsort(item_shingles)
            self._shingles.append(item_shingles[order])
            self._weights.append(weights[order])
            width, starts = select_signature_windows(words, weights, config)
            fingerprints = compute_window_fingerprints(
                hash_shingles(words, FEATURE_WORDS), starts, width
            )
            entries_by_width[width].append(
                (fingerprints, np.full(len(starts), item_idx), item_shingles[starts])
            )
        self._classes = {}
        all_first_shingles = [np.empty(0, np.int64)]
        for width, entries in entries_by_width.items():
            fingerprints, item_indices, first_shingles = map(
                np.concatenate, zip(*entries)
            )
            self._classes[width] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
            )
            all_first_shingles.append(first_shingles)
        self._openings = np.unique(np.concatenate(all_first_shingles))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item id, best similarity) for each item found in a text."""
        words, offsets = hash_words(texts, bare=True)
        best_scores = defaultdict(float)
        for text_idx, item_idx, start, end in self._candidates(words, offsets):
            if best_scores[text_idx, item_idx] < 1:
                best_scores[text_idx, item_idx] = max(
                    best_scores[text_idx, item_idx],
                    self._similarity(item_idx, words[start:end]),
                )
        for (text_idx, item_idx), similarity in best_scores.items():
            if similarity >= self._overlap.threshold:
                yield text_idx, self._item_ids[item_idx], similarity

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int, int]]:
        """Return the (text index, item index, start, end) word spans to verify.

        Each span extends at least the item's length to either side of a matching window's start, clipped to the text.
        """
        candidates, bounds = set(), offsets.tolist()
        for start, width, item_idx in self._near_windows(words):
            text_idx = bisect_right(bounds, start) - 1
            if start + width + FEATURE_WORDS - 1 <= bounds[text_idx + 1]:
                item_length = (
                    len(self._shingles[item_idx]) + self._overlap.shingle_words - 1
                )
                span_start = (start // item_length - 1) * item_length
                candidates.add(
                    (
                        text_idx,
                        item_idx,
                        max(span_start, bounds[text_idx]),
                        min(span_start + 3 * item_length, bounds[text_idx + 1]),
                    )
                )
        return candidates

    def _near_windows(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, width, item index) for each in-radius match of a window whose first shingle is indexed."""
        if not len(self._openings):
            return
        features = hash_shingles(words, FEATURE_WORDS)
        doc_shingles = hash_shingles(words, self._overlap.shingle_words).view(np.int64)
        # This prefilter loses no matches, because a copy's intact window always starts with one of these shingles.
        candidate_starts = np.flatnonzero(
            self._openings.take(
                np.searchsorted(self._openings, doc_shingles), mode="clip"
            )
            == doc_shingles
        )
        for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
            batch_starts = candidate_starts[offset : offset + _WINDOW_BATCH_SIZE]
            for width, (index, item_indices) in self._classes.items():
                starts = batch_starts[batch_starts + width <= len(features)]
                for window_idx, entry_idx in index.search(
                    compute_window_fingerprints(features, starts, width)
                ):
                    yield int(starts[window_idx]), width, int(item_indices[entry_idx])

    def _similarity(self, item_idx: int, words: np.ndarray) -> float:
        """Return the largest fraction of the item's shingle weight covered by any window of the item's length."""
        item_shingles = self._shingles[item_idx]
        weights = self._weights[item_idx]
        doc_shingles = hash_shingles(words, self._overlap.shingle_words).view(np.int64)
        left = np.searchsorted(item_shingles, doc_shingles)
        right = np.searchsorted(item_shingles, doc_shingles, side="right")
        positions = np.flatnonzero(right > left)
        positions = positions[np.argsort(left[positions], kind="stable")]
        shingle_indices = left[positions]
        max_counts = (right - left)[positions]
        # Cap each shingle at its count in the item: an occurrence only scores in windows with fewer earlier ones than that.
        prev_indices = np.arange(len(positions)) - max_counts
        exceeds_cap = (prev_indices >= 0) & (
            shingle_indices[prev_indices.clip(0)] == shingle_indices
        )
        first_window = np.maximum(
            positions - len(item_shingles) + 1,
            np.where(exceeds_cap, positions[prev_indices.clip(0)] + 1, 0),
        )
        increments = np.bincount(
            first_window, weights[shingle_indices], len(doc_shingles) + 1
        )
        return round(
            float(
                np.cumsum(
                    increments
                    - np.bincount(
                        positions + 1, weights[shingle_indices], len(doc_shingles) + 1
                    )
                ).max()
            ),
            _ROUNDING_DIGITS,
        )


def _compute_shingle_frequencies(
    benchmark_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each distinct ``text`` that has shingles, with its ``item_id`` and ``shared`` shingle document frequencies."""

    @arrow_udf("array<long>")
    def extract_distinct_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            np.unique(hash_shingles(words, shingle_words)).view(np.int64)
            for words in hash_words_per_text(texts, bare=True)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    items_df = benchmark_df.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items_df = measured(
        items_df.withColumns(
            {"key": md5("text"), "shingles": extract_distinct_shingles("text")}
        )
    )
    shingles_df = items_df.select("key", explode("shingles").alias("shingle"))
    shared_df = lookup_join(
        shingles_df,
        shingles_df.groupBy("shingle").count().where("count > 1"),
        "shingle",
    )
    shared_df = shared_df.groupBy("key").agg(
        map_from_entries(collect_list(struct("shingle", "count"))).alias("shared")
    )
    return measured(
        items_df.where("size(shingles) > 0")
        .join(shared_df, "key", "left")
        .drop("shingles")
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    row_id: Column,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return an (``id``, ``item_id``, ``similarity``) row for each benchmark item found in each row's ``text``.

    Matching ignores case and punctuation. Null or empty texts never match, nor do items with fewer words
    than a shingle, which are too short to identify anything. Null ids are passed through. Items are
    deduplicated by text, keeping the smallest id. Extra columns are ignored.
    """
    if config.shingle_words < FEATURE_WORDS:
        raise ValueError(f"A shingle needs at least {FEATURE_WORDS} words.")
    texts_df = docs_df.select(
        row_id.cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    items_df = _compute_shingle_frequencies(benchmark_df, config.shingle_words)
    num_shards = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / config.index_bytes
    )

    def find_shard_matches(shard: int) -> DataFrame:
        shard_items = items_df.where(
            pmod(xxhash64("key"), lit(num_shards)) == shard
        ).toArrow()

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(shard_items, config)
            for batch in slice_batches(batches, _SLICE_BYTES):
                if matches := list(index.matches(batch["text"])):
                    row_indices, item_ids, similarities = map(list, zip(*matches))
                    yield pa.record_batch(
                        [batch["id"].take(row_indices), item_ids, similarities],
                        _MATCH_SCHEMA,
                    )

        return measured(
            texts_df.mapInArrow(
                search_batches, "id long, item_id long, similarity double"
            )
        )

    return reduce(DataFrame.union, map(find_shard_matches, range(num_shards)))


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count, closest item and its similarity for each ``doc_id``.

    Ties are broken by the smallest item id. Rows with the same ``doc_id``, including null, are aggregated together.
    """
    matches_df = find_benchmark_matches(
        docs_df, col("doc_id"), benchmark_df, config
    ).withColumnRenamed("id", "doc_id")
    matches_df = matches_df.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    sort_key = when(isnotnull("similarity"), struct(-col("similarity"), "item_id"))
    return (
        matches_df.unionByName(docs_df.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("similarity") > 0).alias("contaminated"),
            F.count("similarity").alias("n_items"),
            min_by("item_id", sort_key).alias("closest_item"),
            coalesce(F.max("similarity"), lit(0.0)).alias("similarity"),
        )
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Each row is evaluated on its own text."""
    row_key = xxhash64(docs_df["doc_id"], docs_df["text"])
    return filter_by_ids(
        docs_df,
        row_key,
        find_benchmark_matches(docs_df, row_key, benchmark_df, config).select("id"),
        "left_anti",
    )
