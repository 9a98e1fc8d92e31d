"""Nearest-centroid language identification.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means
fits several centroids per language to cover different writing styles. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if that similarity is unusually low.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starloom.llm.expressions import sanitize_text
from starloom.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
NUM_FEATURES = 2**FEATURE_BITS
# Limits the model size to 128 MB, since it is sent to every task.
MAX_CENTROIDS = 1024
_K_MEANS_ITERATIONS = 10
_BATCH_CHARS = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CharNgramVectorizer:
    """Counts hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_gap = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
        )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and their counts. Both are empty only if the text has no letters."""
        if len(text) <= _BATCH_CHARS:
            return np.unique(self._features(text), return_counts=True)
        chunks = (
            text[start : start + _BATCH_CHARS]
            for start in range(0, len(text), _BATCH_CHARS)
        )
        counts = sum(
            np.bincount(self._features(chunk), minlength=NUM_FEATURES)
            for chunk in chunks
        )
        return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]

    def _features(self, text: str) -> np.ndarray:
        symbols = self._letter_or_gap[
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        ]
        is_letter = symbols != ord(" ")
        symbols = symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
        hashes, ngrams = symbols * _HASH_MULTIPLIER, []
        for size in range(2, MAX_NGRAM_LENGTH + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[size - 1 :]
            ) * _HASH_MULTIPLIER
            ngrams.append(hashes >> (32 - FEATURE_BITS))
        return np.concatenate(ngrams)

    def vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the L2-normalised TF-IDF vector, using sublinear term frequency."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        return features, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier. ``centroids`` has one column per entry of ``languages`` and ``least_cosines``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: list[float]

    def identify(self, text: Column) -> Column:
        """Classify the whole text, returning a struct of ``lang``, ``score`` (cosine similarity) and ``rejected``.

        Null texts and texts without letters are labelled ``UNDETERMINED``, score 0 and are rejected, as are
        all texts if the model has no languages. Ties go to the language that sorts first.
        """

        @arrow_udf("lang string, score double, rejected boolean")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorizer = CharNgramVectorizer()
            result_type = pa.struct(
                {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
            )
            for texts in batches:
                yield pa.array(
                    [
                        self._nearest(*vectorizer.vector(text.as_py(), self.idf))
                        for text in texts
                    ],
                    result_type,
                )

        return predict_language(sanitize_text(text))

    def _nearest(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[str, float, bool]:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids.take(features, axis=0)
        best_idx = similarities.argmax()
        return (
            self.languages[best_idx],
            min(float(similarities[best_idx]), 1.0),
            bool(similarities[best_idx] < self.least_cosines[best_idx]),
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``. Other columns are ignored.

    Document frequencies are computed over all labelled rows, including duplicates. Each language's centroids
    are fitted on at most ``sample_per_language`` distinct texts, sampled by hash. The model rejects a text if
    its cosine similarity is below ``rejection_ratio`` times the 5th percentile for that language's sample.
    """
    labelled_df = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectorizer = CharNgramVectorizer()
        for batch in batches:
            features, weights = zip(
                *(vectorizer.vector(text.as_py(), idf) for text in batch["text"])
            )
            columns = {
                "features": pa.array(features).cast(pa.list_(pa.int32())),
                "weights": pa.array(weights),
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "draw": batch["draw"]} | columns
            )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = list(zip(sample["features"].to_numpy(), sample["weights"].to_numpy()))
        centroids, similarities = _spherical_k_means(vectors, centroids_per_language)
        common_fields = {
            "lang": sample["lang"][0].as_py(),
            "least_cosine": rejection_ratio * float(np.quantile(similarities, 0.05)),
        }
        return pa.Table.from_pylist(
            [common_fields | {"centroid": centroid} for centroid in centroids]
        )

    sample = _sample_by_language(
        labelled_df, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    vectors = sample.mapInArrow(
        vectorize_batches,
        "lang string, draw long, features array<int>, weights array<float>",
    )
    by_language = vectors.where("size(features) > 0").groupBy("lang")
    centroid_rows = by_language.applyInArrow(
        fit_centroids, "lang string, least_cosine double, centroid array<float>"
    )
    centroid_rows = centroid_rows.toArrow().sort_by("lang")
    centroids = (
        centroid_rows["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        centroid_rows["lang"].to_pylist(),
        centroid_rows["least_cosine"].to_pylist(),
    )


def _sample_by_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hash (``draw``) for each language.

    Each language is pre-filtered to roughly ``sample_size`` texts so that a common one does not skew a single task.
    """
    hashed_df = docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    language_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages would need over {MAX_CENTROIDS} centroids."
        )
    hash_bounds = [
        lit(item)
        for lang, num_texts in language_counts
        for item in (lang, 1.2 * sample_size / num_texts * 2**63)
    ]
    prefiltered_df = (
        hashed_df.where(col("draw") <= create_map(*hash_bounds)[col("lang")])
        if language_counts
        else hashed_df
    )
    return top_per_group(prefiltered_df.distinct(), ["lang"], ["draw"], sample_size)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition counts. An extra feature index holds the document count."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectorizer = CharNgramVectorizer()
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[NUM_FEATURES] += len(batch)
            for text in batch["text"]:
                doc_freqs[vectorizer.counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES + 1
    )
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors, returning up to k unit centroids and each vector's highest cosine similarity."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((k, NUM_FEATURES), np.float32)
        for (features, weights), cluster_idx in zip(vectors, assignments):
            sums[cluster_idx, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)
