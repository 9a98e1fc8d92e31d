"""Detect near-duplicate embeddings with iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred and projected onto their principal components. A learned rotation aligns them with
the vertices of a hypercube, which balances variance across the bits. The codes from several rotations
are split into substrings, one per hash table. Vectors that share a substring and whose full codes are
within a Hamming radius are reranked by the cosine similarity of the original embeddings.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    xxhash64,
)

from starloom.llm.components import find_duplicate_groups, with_component_ids
from starloom.llm.neighbourhoods import (
    TILE_KEY,
    assign_anchors,
    hash_to_block,
    repartition_and_group,
    tiled,
    with_neighbourhood_totals,
)
from starloom.operators.joins import filter_by_ids, salted_lookup_join
from starloom.session import (
    checkpoint,
    measured,
    scratch,
    get_shuffle_partitions,
    materialize_with_metrics,
)

NUM_COMPONENTS = 64
MAX_TABLES = 128
# Each hash table has 2**EXTRA_BITS buckets per vector to keep random collisions rare.
EXTRA_BITS = 6
_ROTATION_ITERATIONS = 30
_NUM_PROBES = 2000
_ROW_BATCH_SIZE = 1024
_TILES_PER_TASK, _LEAST_BLOCK = 4, 32


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``tables`` substrings of ``bits`` bits. Candidates must be within Hamming distance ``radius``."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int = 0

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = (
            _pad_or_truncate(unit_vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        return signs.reshape(len(unit_vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int64)
        )


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix of unit-length rows, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray,
    rng: np.random.Generator,
    num_iterations: int = _ROTATION_ITERATIONS,
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(num_iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, miss: float
) -> Quantiser:
    """Fit a quantiser for ``num_vectors`` vectors with false negative rate ``miss`` for pairs exactly at the threshold.

    Half of the sample is used to train the rotations. The held-out half is rotated by the threshold angle,
    and the resulting bit flip rate determines the number of hash tables and the substring length.
    """
    rng = np.random.default_rng(0)
    training = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    mean = training.sum(axis=0) / (len(training) + 1)
    pca_axes = np.linalg.eigh((training - mean).T @ (training - mean))[1][
        :, -NUM_COMPONENTS:
    ]
    projected = (training - mean) @ pca_axes
    rotations = [pca_axes @ learn_rotation(projected, rng)]

    probes = rng.choice(held_out, _NUM_PROBES)
    orthogonal = rng.choice(sample, _NUM_PROBES) + 0.01 * rng.normal(size=probes.shape)
    orthogonal -= probes * (orthogonal * probes).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-12
    perturbed = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
    flip_rate = (
        ((probes - mean) @ rotations[0] > 0) != ((perturbed - mean) @ rotations[0] > 0)
    ).mean()
    flip_rate = max(flip_rate, math.acos(threshold) / math.pi, 1e-3)

    def count_required_tables(bits: int) -> int:
        return math.ceil(math.log(miss) / math.log1p(-((1 - flip_rate) ** bits)))

    max_bits = num_vectors.bit_length() + EXTRA_BITS
    bits = next(
        (
            bits
            for bits in range(max_bits, 1, -1)
            if count_required_tables(bits) <= MAX_TABLES
        ),
        1,
    )
    num_tables = count_required_tables(bits)
    while len(rotations) * pca_axes.shape[1] < num_tables * bits:
        rotations.append(pca_axes @ learn_rotation(projected, rng))
    quantiser = Quantiser(
        mean, np.hstack(rotations)[:, : num_tables * bits], num_tables, bits
    )
    max_distance = (
        np.bitwise_count(quantiser.codes(probes) ^ quantiser.codes(perturbed))
        .sum(axis=1)
        .max()
    )
    return replace(quantiser, radius=max(int(max_distance), num_tables - 1))


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    sample_size: int = 4096,
    miss: float = 1e-3,
    block_vectors: int = 1000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Rows with the same ``label`` are linked if their ``embedding`` cosine similarity reaches the threshold. There
    are no false positives, and the false negative rate at the threshold is about ``miss``. The quantiser is fitted
    on at most ``sample_size`` distinct vectors, sampled by hash, and every vector is indexed. Each task compares
    two blocks of up to ``block_vectors`` vectors at a time, and returns counts instead of pairs.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked to
    each other, and rows that share an id belong to the same component. Extra columns are ignored.
    """
    input_df = vectors_df.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite_nonzero = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & is_finite_nonzero
    ).eqNullSafe(True)
    # Exact duplicates are indexed once, keyed by two independent hashes to guard against collisions.
    dedup_keys = {
        "id": xxhash64("label", "embedding"),
        "check": xxhash64(lit(1), "embedding", "label"),
    }
    valid_df = input_df.where(is_valid).withColumns(dedup_keys)
    invalid_df = input_df.where(~is_valid).select(
        col("vec_id").alias("id"), lit(0).cast("long").alias("n_links")
    )

    with scratch(vectors_df.sparkSession):
        value_aggs = [any_value(name).alias(name) for name in ("label", "embedding")]
        deduped_df = valid_df.groupBy(*dedup_keys).agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies"), *value_aggs
        )
        distinct_df, metrics = materialize_with_metrics(deduped_df, vectors=count("*"))
        if not metrics["vectors"]:
            return _format_report(invalid_df.withColumn("component_id", col("id")))
        sample = (
            distinct_df.orderBy(*dedup_keys)
            .limit(sample_size)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        quantiser = fit_quantiser(
            l2_normalize(sample), metrics["vectors"], threshold, miss
        )
        linked_df = measured(
            _link_similar_vectors(distinct_df, quantiser, threshold, block_vectors)
        )

        exact_counts_df = distinct_df.select(
            *dedup_keys, "first_id", "copies", (col("copies") - 1).alias("n_links")
        )
        totals = exact_counts_df.unionByName(
            linked_df.drop("root"), allowMissingColumns=True
        ).groupBy(*dedup_keys, "first_id")
        totals = measured(
            totals.agg(
                F.max("copies").alias("copies"), F.sum("n_links").alias("n_links")
            )
        )
        link_counts_df = salted_lookup_join(
            valid_df, totals, list(dedup_keys), size="copies", spread_by="vec_id"
        )
        link_counts_df = measured(
            link_counts_df.select(col("vec_id").alias("id"), "n_links", "first_id")
        )
        components_df = find_duplicate_groups(
            linked_df.select("first_id", "root").union(
                link_counts_df.select("id", "first_id")
            )
        )
        return checkpoint(
            _format_report(
                with_component_ids(
                    link_counts_df.drop("first_id").union(invalid_df), components_df
                )
            )
        )


def _format_report(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _link_similar_vectors(
    distinct_df: DataFrame, quantiser: Quantiser, threshold: float, block_vectors: int
) -> DataFrame:
    """Return the link count and tile-local component ``root`` of each linked vector in each tile."""

    @arrow_udf("array<long>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors.slice(start, _ROW_BATCH_SIZE)
            for start in range(0, len(vectors), _ROW_BATCH_SIZE)
        )
        return pa.array(
            [
                code
                for batch in batches
                for code in quantiser.codes(l2_normalize(batch))
            ],
            pa.list_(pa.int64()),
        )

    distinct_df = distinct_df.withColumn("dimensions", size("embedding"))
    exploded_df = distinct_df.select(
        "*", posexplode(encode_vectors("embedding")).alias("table", "substring")
    )
    bucket = xxhash64("label", "dimensions", "table", "substring")
    entries_df = measured(exploded_df.select("id", "table", bucket.alias("bucket")))
    members_df = measured(
        assign_anchors(entries_df)
        .groupBy("anchor", "id")
        .agg(collect_list("table").alias("tables"))
    )

    # To limit skew, shrink the blocks when one tile would be a large fraction of a task's share of the comparisons.
    num_comparisons = (
        members_df.groupBy("anchor").count().agg(F.sum(F.pow("count", 2))).first()[0]
        or 0
    )
    target_block_size = math.sqrt(
        num_comparisons
        / (_TILES_PER_TASK * get_shuffle_partitions(distinct_df.sparkSession))
    )
    block_counts_df = with_neighbourhood_totals(
        members_df,
        blocks=ceil(
            count("*") / min(max(target_block_size, _LEAST_BLOCK), block_vectors)
        ),
    )
    member_vectors_df = block_counts_df.join(
        filter_by_ids(
            distinct_df, distinct_df["id"], members_df.select("id"), "left_semi"
        ),
        "id",
    )
    tiles_df = tiled(
        member_vectors_df.withColumn("block", hash_to_block("blocks")), col("blocks")
    )
    return repartition_and_group(
        tiles_df, *TILE_KEY, "label", "dimensions"
    ).applyInArrow(
        lambda tile: _rerank(tile, quantiser, threshold),
        "id long, check long, first_id long, n_links long, root long",
    )


def _rerank(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    unit_vectors = l2_normalize(tile["embedding"].combine_chunks())
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("first_block", "second_block")
    )
    is_link = _candidates(
        quantiser.codes(unit_vectors),
        tile["tables"].to_numpy(),
        left,
        right,
        quantiser.radius,
    )
    is_link &= unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(left, right) else is_link
    )
    src, dst = left[src], right[dst]

    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copy_counts[dst], len(tile)) + np.bincount(
        dst, copy_counts[src], len(tile)
    )
    result = tile.select(["id", "check", "first_id"]).append_column(
        "n_links", [link_counts.astype(np.int64)]
    )
    return result.append_column(
        "root", tile["first_id"].take(_find_component_roots(len(tile), src, dst))
    ).filter(link_counts > 0)


def _candidates(
    codes: np.ndarray,
    tables: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return a mask of the pairs that are within the Hamming radius and assigned to this neighbourhood.

    A pair may appear in several neighbourhoods, but is counted only in that of the first hash table where
    it collides. ``tables`` lists, for each vector, the hash tables that placed it in this neighbourhood.
    """
    table_mask = np.zeros(codes.shape, bool)
    for row, table_indices in zip(table_mask, tables):
        row[table_indices] = True
    is_assigned = np.zeros((len(left), len(right)), bool)
    distance = np.zeros(is_assigned.shape, np.uint16)
    for table_idx in reversed(range(codes.shape[1])):
        substring_distance = np.bitwise_count(
            codes[left, table_idx, None] ^ codes[right, table_idx]
        )
        distance += substring_distance
        is_assigned = np.where(
            substring_distance == 0, table_mask[left, table_idx, None], is_assigned
        )
    return is_assigned & (distance <= radius)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
