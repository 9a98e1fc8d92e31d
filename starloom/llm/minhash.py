"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Each shingle set is reduced to a MinHash signature using universal hash functions, and each band of the
signature is hashed to a bucket. Documents that share a bucket are verified, first on their full signatures
and then on their shingle sets. Only edges that merge two components are kept, so a cluster of n
near-duplicates produces about n edges.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.components import find_duplicate_groups, with_component_ids
from starloom.llm.expressions import sanitize_text
from starloom.llm.neighbourhoods import (
    TILE_KEY,
    assign_anchors,
    hash_to_block,
    repartition_and_group,
    tiled,
    with_neighbourhood_totals,
)
from starloom.llm.words import slice_batches, hash_shingles, hash_words_per_text
from starloom.operators.joins import filter_by_ids, salted_lookup_join
from starloom.session import (
    checkpoint,
    measured,
    scratch,
    get_shuffle_partitions,
    materialize_with_metrics,
)

BLOCK_BYTES = 2**23
_SHINGLE_BATCH_SIZE = 512
_SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "row_key": pa.int64(),
        "text_bytes": pa.int32(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


class MinHash:
    """MinHash functions and LSH bands for a given Jaccard threshold.

    Uses enough bands of ``band_rows`` hashes that a pair exactly at the threshold shares no bucket with
    probability at most ``miss``. The same bound applies to the false negative rate of the signature check.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        band_rows: int = 6,
        miss: float = 1e-6,
    ):
        if not 0 < threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        num_bands = math.ceil(math.log(miss) / math.log1p(-(threshold**band_rows)))
        odd_multipliers = np.random.default_rng(0).integers(
            2**64, size=(2, num_bands, band_rows), dtype=np.uint64
        ) | np.uint64(1)
        self._multipliers = odd_multipliers[0].reshape(-1, 1)
        self._band_mixers = odd_multipliers[1]
        self._least_agreement = _binomial_quantile(
            num_bands * band_rows, threshold, miss
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle counts as one shingle."""

        def get_distinct_shingles(words: np.ndarray) -> np.ndarray:
            hashes = np.sort(
                hash_shingles(words, min(self.shingle_words, len(words)) or 1)
            )
            return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

        return [get_distinct_shingles(words) for words in hash_words_per_text(texts)]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-shift universal hashing."""
        min_hashes = np.full(
            (len(shingle_sets), len(self._multipliers)), 2**64 - 1, np.uint64
        )
        for row, hashes in zip(min_hashes, shingle_sets):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        self._multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
                    ).min(axis=1),
                    out=row,
                )
        return min_hashes >> np.uint64(16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        return (
            (signatures.reshape(-1, *self._band_mixers.shape) * self._band_mixers)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = self.sets(batch["text"])
            digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
            buckets = list(self.buckets(self.signatures(shingle_sets)))
            passthrough_cols = batch.select(["id", "row_key", "text_bytes"]).columns
            yield pa.record_batch(
                [*passthrough_cols, list(map(len, shingle_sets)), digests, buckets],
                _SKETCH_SCHEMA,
            )

    def link(self, block: pa.Table) -> pa.Table:
        """Return edges that merge the components (identified by ``label``) with similar texts in the block."""
        shingle_sets = self.sets(block["text"].combine_chunks())
        signatures = self.signatures(shingle_sets)
        buckets = self.buckets(signatures)
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(
            shingle_ids,
            np.cumsum([len(hashes) for hashes in shingle_sets[:-1]], dtype=int),
        )
        in_current_set = np.zeros(len(distinct_shingles), bool)
        labels = block["label"].to_numpy()
        roots = labels.copy()
        for row, current_set in enumerate(shingle_sets):
            candidates = np.flatnonzero(roots[:row] != roots[row])
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            match_counts = (signatures[candidates] == signatures[row]).sum(axis=1)
            ranked_indices = np.argsort(-match_counts)[
                : np.count_nonzero(match_counts >= self._least_agreement)
            ]
            in_current_set[current_set] = True
            for candidate in candidates[ranked_indices].tolist():
                if roots[candidate] != roots[row] and self._similar(
                    len(current_set), in_current_set[shingle_sets[candidate]]
                ):
                    roots[roots == max(roots[candidate], roots[row])] = min(
                        roots[candidate], roots[row]
                    )
            in_current_set[current_set] = False
        edges = np.unique(np.column_stack([labels, roots])[labels != roots], axis=0)
        return pa.table({"id": edges[:, 0], "component_id": edges[:, 1]})

    def _similar(self, set_size: int, is_shared: np.ndarray) -> bool:
        num_shared = int(np.count_nonzero(is_shared))
        return (
            num_shared * self.threshold.denominator
            >= (set_size + len(is_shared) - num_shared) * self.threshold.numerator
        )


def _binomial_quantile(trials: int, success_prob: float, level: float) -> int:
    def pmf(successes: int) -> float:
        log_comb = math.log(math.comb(trials, successes))
        return math.exp(
            log_comb
            + successes * math.log(success_prob)
            + (trials - successes) * math.log1p(-success_prob)
        )

    return next(
        successes
        for successes, cdf in enumerate(accumulate(map(pmf, range(trials + 1))))
        if cdf > level
    )


def near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_docs: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least the threshold.
    Each task compares up to two blocks at a time, each of about ``block_docs`` documents or ``BLOCK_BYTES``
    of text. The block size does not affect the result.

    Null or blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept with a null component. Rows that share an id are treated as one document, combining the edges of
    all their texts. Other columns are ignored.
    """
    with scratch(docs.sparkSession):
        sketches, groups = _compute_sketches_and_groups(
            docs, minhash or MinHash(), block_docs
        )
        shingle_counts = sketches.select("id", "n_shingles")
        result_df = with_component_ids(shingle_counts.where("id IS NOT NULL"), groups)
        result_df = checkpoint(
            result_df.unionByName(
                shingle_counts.where("id IS NULL"), allowMissingColumns=True
            )
        )
    return result_df.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_docs: int = 1000
) -> DataFrame:
    """Return the rows kept by ``near_duplicates`` with all columns, deduplicated on ``doc_id`` and ``text``."""
    with scratch(docs.sparkSession):
        sketches, groups = _compute_sketches_and_groups(
            docs, minhash or MinHash(), block_docs
        )
        ids_are_unique = sketches.groupBy("id").count().where("count > 1").isEmpty()
    deduplicated_df = filter_by_ids(
        docs, docs["doc_id"], groups.select("id"), "left_anti"
    )
    return (
        deduplicated_df
        if ids_are_unique
        else deduplicated_df.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches_and_groups(
    docs: DataFrame, minhash: MinHash, block_docs: int
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumns(
        {"row_key": xxhash64("id", "text"), "text_bytes": octet_length("text")}
    )
    sketches = measured(
        texts.mapInArrow(minhash.sketch, from_arrow_schema(_SKETCH_SCHEMA))
    )

    # Connect documents with identical shingle sets directly, and bucket only the one with the smallest id.
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    block_fraction = greatest(F.max("text_bytes") / BLOCK_BYTES, lit(1 / block_docs))
    distinct_sets = measured(
        valid_sketches.groupBy("set_digest").agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            block_fraction.cast("decimal(18,9)").alias("weight"),
            any_value("buckets").alias("buckets"),
        )
    )
    duplicate_sets = distinct_sets.where("copies > 1").select(
        "set_digest", "first_id", "copies"
    )
    exact_matches = salted_lookup_join(
        valid_sketches, duplicate_sets, ["set_digest"], size="copies", spread_by="id"
    )

    entries = distinct_sets.select(
        explode("buckets").alias("bucket"), col("first_id").alias("id"), "weight"
    )
    members = measured(
        assign_anchors(entries).select("anchor", "id", "weight").distinct()
    )
    edges = _find_duplicate_edges(
        members,
        filter_by_ids(texts, texts["id"], members.select("id"), "left_semi"),
        sketches,
        minhash,
    )
    return sketches, find_duplicate_groups(
        edges.union(exact_matches.select("id", "first_id"))
    )


def _find_duplicate_edges(
    members: DataFrame, texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find enough verified edges to connect all similar members of each neighbourhood.

    The first pass compares documents within each block. This connects most of a large near-duplicate cluster,
    so the cross-block pass only needs the tiles that have a member outside that cluster.
    """

    def find_edges(df: DataFrame, *keys: str) -> DataFrame:
        blocks = repartition_and_group(df.select(*keys, "label", "text"), *keys)
        return blocks.applyInArrow(
            lambda block: minhash.link(block), "id long, component_id long"
        )

    members, metrics = materialize_with_metrics(
        with_neighbourhood_totals(members, blocks=ceil(F.sum("weight")).cast("long")),
        most=F.max("blocks"),
    )
    block_members = members.withColumns(
        {"block": hash_to_block("blocks"), "label": col("id")}
    )
    edges = find_edges(block_members.join(texts, "id"), "anchor", "block")
    if (metrics["most"] or 0) <= 1:
        return edges

    groups = find_duplicate_groups(edges)
    multi_block_members = members.where("blocks > 1").drop("blocks")
    texts, metrics = materialize_with_metrics(
        filter_by_ids(
            texts, texts["id"], multi_block_members.select("id"), "left_semi"
        ),
        bytes=F.sum("text_bytes"),
    )
    exclusive_counts = _count_exclusive_shingles(
        texts,
        minhash,
        max(
            metrics["bytes"] // BLOCK_BYTES, get_shuffle_partitions(texts.sparkSession)
        ),
    )
    candidates = with_component_ids(
        _prune_isolated_members(
            multi_block_members,
            sketches.join(exclusive_counts, "row_key", "left"),
            minhash,
        ),
        groups,
    )
    unresolved_members = _assign_blocks(
        measured(candidates.withColumnRenamed("component_id", "label"))
    )
    return groups.union(
        find_edges(
            tiled(unresolved_members.join(texts, "id"), col("open_blocks")), *TILE_KEY
        )
    )


def _count_exclusive_shingles(
    texts: DataFrame, minhash: MinHash, num_shards: int
) -> DataFrame:
    """Count the shingles that occur in no other text as ``own``, per ``row_key``. Zero counts are omitted."""

    def shard_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = minhash.sets(batch["text"])
            row_keys = np.repeat(
                batch["row_key"].to_numpy(), list(map(len, shingle_sets))
            )
            hashes, first_indices, doc_freqs = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            shard_ids, offsets = np.unique(
                (hashes >> 32) * np.uint64(num_shards) >> 32, return_index=True
            )
            columns = {
                "hashes": pa.array(hashes.view(np.int64)),
                "owners": pa.array(row_keys[first_indices], mask=doc_freqs > 1),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([*offsets, len(hashes)], values)
                for name, values in columns.items()
            }
            yield pa.record_batch({"shard": shard_ids.view(np.int64)} | list_columns)

    def count_exclusive(shard: pa.Table) -> pa.Table:
        hashes, row_keys = (
            shard[name].combine_chunks().flatten() for name in ("hashes", "owners")
        )
        _, first_indices, occurrences = np.unique(
            hashes.to_numpy(), return_index=True, return_counts=True
        )
        return pa.table(
            row_keys.take(first_indices[occurrences == 1])
            .drop_null()
            .value_counts()
            .flatten(),
            ["row_key", "own"],
        )

    sharded_df = texts.select("row_key", "text").mapInArrow(
        shard_shingles, "shard long, hashes array<long>, owners array<long>"
    )
    partial_counts = repartition_and_group(sharded_df, "shard").applyInArrow(
        count_exclusive, "row_key long, own long"
    )
    return partial_counts.groupBy("row_key").agg(F.sum("own").alias("own"))


def _prune_isolated_members(
    members: DataFrame, shingle_counts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members whose Jaccard upper bound within their neighbourhood is below the threshold.

    Shared boilerplate can fill a bucket with dissimilar texts that never merge into a component. The bound
    holds because a text's exclusive shingles are in no intersection, while the other text's enlarge the union.
    """
    member_stats = members.join(
        shingle_counts.select("id", "n_shingles", coalesce("own", lit(0)).alias("own")),
        "id",
    )
    member_stats = with_neighbourhood_totals(
        measured(member_stats), fewest_own=F.min("own")
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + col("fewest_own")
    can_match = (
        max_intersection * minhash.threshold.denominator
        >= min_union * minhash.threshold.numerator
    )
    return member_stats.where(can_match).select(*members.columns).distinct()


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash members to blocks, reserving the first ``open_blocks`` for those outside the neighbourhood's largest component."""
    by_label = members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("members")
    )
    open_blocks = ceil(F.sum("weight") - F.max("weight")).cast("long")
    block_plans = by_label.groupBy("anchor").agg(
        F.sum("members").alias("members"),
        F.max(struct("weight", "label"))["label"].alias("largest"),
        open_blocks.alias("open_blocks"),
        (open_blocks + ceil(F.max("weight")).cast("long")).alias("blocks"),
    )
    joined_df = salted_lookup_join(
        members,
        block_plans.where("open_blocks > 0"),
        ["anchor"],
        size="members",
        spread_by="id",
    )
    largest_component_block = col("open_blocks") + hash_to_block(
        col("blocks") - col("open_blocks")
    )
    return joined_df.withColumn(
        "block",
        when(expr("label = largest"), largest_component_block).otherwise(
            hash_to_block("open_blocks")
        ),
    )
