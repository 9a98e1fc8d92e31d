"""Compression-based text quality scoring.

One zstandard dictionary is trained on good text and one on bad. Each text is compressed with both, and
the difference in compressed size, normalised by text length, is mapped to a probability by a logistic
regression fitted on labelled texts held out from dictionary training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    tanh,
    xxhash64,
)

from starloom.llm.expressions import let
from starloom.llm.logistic import fit_logistic
from starloom.session import measured, scratch

# Compress in chunks, because in a long text back-references to earlier content outweigh any dictionary.
CHUNK_BYTES = 1024
CHUNKS_PER_TEXT = 3
COMPRESSION_LEVEL = 3
# At this text size, the compression saving and the prior for short texts have equal weight.
PRIOR_BYTES = 256
# Upper bound on the compression ratio of a chunk of ordinary prose without a dictionary.
PROSE_COMPRESSION_RATIO = 3
_NUM_FEATURES = 4


@dataclass(frozen=True)
class QualityModel:
    bad_dictionary: bytes
    good_dictionary: bytes
    coefficients: tuple[float, ...] = (0.0,) * _NUM_FEATURES

    def features(self, text: Column) -> Column:
        """Return the normalised compression saving in percent, plus intercept, short-text and repetition terms.

        Very short or highly repetitive texts gain almost nothing from either dictionary, so the model
        also adjusts for a text's length and how well it compresses without a dictionary.
        """
        dictionaries = (self.bad_dictionary, self.good_dictionary, b"")

        @arrow_udf("array<double>")
        def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = list(map(_create_compressor, dictionaries))

            def compute_features(data: bytes) -> list[float]:
                bad_size, good_size, baseline_size = (
                    _compressed_size(compressor, data) for compressor in compressors
                )
                size = len(data) + PRIOR_BYTES
                repetition = max(len(data) / PROSE_COMPRESSION_RATIO - baseline_size, 0)
                return [
                    100 * (bad_size - good_size) / size,
                    1.0,
                    PRIOR_BYTES / size,
                    100 * repetition / size,
                ]

            for texts in batches:
                yield pa.array(
                    [compute_features(text.as_py()) for text in texts],
                    pa.list_(pa.float64()),
                )

        return features_udf(_to_bytes(text))

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is good. Null or empty text gets the short-text prior."""
        log_odds = let(
            self.features(text),
            lambda x: sum(x[i] * w for i, w in enumerate(self.coefficients)),
        )
        return (1 + tanh(log_odds / 2)) / 2


def _to_bytes(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return sum(
        len(compressor.compress(data[i : i + CHUNK_BYTES]))
        for i in range(0, len(data), CHUNK_BYTES)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 6000,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Up to ``sample_per_class`` labelled ids per class are sampled by hash: two thirds for dictionary
    training and one third for calibration, which is reweighted to the original class proportions.

    Null ids and other labels are ignored, and an id with conflicting labels counts as bad. For duplicate
    ids, the lexicographically greatest text is used. With no labelled documents, every text scores 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    with scratch(docs.sparkSession):
        valid_labels = measured(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_sizes = dict(valid_labels.groupBy("quality").count().collect())
        hash_ordered = valid_labels.withColumn("draw", xxhash64("doc_id")).orderBy(
            "draw"
        )
        sampled_ids = (
            hash_ordered.where("quality = 0")
            .limit(sample_per_class)
            .union(hash_ordered.where("quality = 1").limit(sample_per_class))
        )
        sample = docs.select("doc_id", _to_bytes(col("text")).alias("text")).join(
            broadcast(sampled_ids), "doc_id"
        )
        sample = measured(
            sample.groupBy("quality", "draw").agg(F.max("text").alias("text"))
        )

        is_held_out = pmod("draw", lit(3)) == 0
        class_chunks = [
            _sample_chunks(sample.where(~is_held_out & (col("quality") == quality)))
            for quality in (0, 1)
        ]
        model = QualityModel(
            *(_train_dictionary(chunks, dictionary_bytes) for chunks in class_chunks)
        )
        calibration = sample.where(is_held_out).select(
            "draw", "quality", model.features(col("text")).alias("features")
        )
        coefficients = _fit_platt_scaling(sorted(calibration.collect()), class_sizes)
    return QualityModel(model.bad_dictionary, model.good_dictionary, coefficients)


def _sample_chunks(sample: DataFrame) -> list[bytes]:
    """Collect up to ``CHUNKS_PER_TEXT`` evenly spaced chunks per text, so long texts do not dominate a dictionary."""
    size = octet_length("text")
    step = greatest(lit(CHUNK_BYTES), ceil(size / CHUNKS_PER_TEXT).cast("int"))
    starts = sample.where(size > 0).withColumn(
        "start", explode(sequence(lit(1), size, step))
    )
    rows = starts.select(
        "draw", "start", substring("text", col("start"), CHUNK_BYTES)
    ).collect()
    return [bytes(chunk) for _, _, chunk in sorted(rows)]


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    # The trainer fails on too little data, so fall back to using the chunks as a raw content dictionary.
    if len(chunks) < 8 or sum(map(len, chunks)) < CHUNK_BYTES:
        return b"\n".join(chunks)
    return zstandard.train_dictionary(
        size, chunks, k=256, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _fit_platt_scaling(
    calibration_rows: list, class_sizes: dict[int, int]
) -> tuple[float, ...]:
    """Fit Platt scaling coefficients, smoothing the targets away from 0 and 1 based on each class's sample count."""
    quality = np.array([row.quality for row in calibration_rows], int)
    features = np.array([row.features for row in calibration_rows]).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.bincount(quality, minlength=2)
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[
        quality
    ]
    weights = np.array([class_sizes[label] / counts[label] for label in quality])
    weights *= len(calibration_rows) / max(weights.sum(), 1)
    return tuple(fit_logistic(features, targets, weights, penalty=0.1).tolist())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, preserving all columns and duplicates."""
    return docs.where(model.score(docs["text"]) >= threshold)
