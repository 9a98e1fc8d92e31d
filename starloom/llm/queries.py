"""Queries that run each operator on a full table from an input folder and return a result small enough to audit."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starloom.llm.decontamination import detect_contamination
from starloom.llm.embeddings import find_embedding_duplicates
from starloom.llm.expressions import in_fold
from starloom.llm.language import fit_language_model
from starloom.llm.minhash import MinHash, near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.pii import fit_span_classifier
from starloom.llm.pii_labelers import BASE_KINDS
from starloom.llm.quality import fit_quality_model
from starloom.llm.sharding import assign_shards
from starloom.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_table,
)
from starloom.llm.warc import build_page_index, read_warc, write_warc
from starloom.session import make_unique_path


def duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity of at least 0.98, and keep the first of each cluster."""
    return find_embedding_duplicates(
        read_table(spark, input_dir, EMBEDDINGS), threshold=0.98
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, input_dir, DOCUMENTS), end_id=1, sequence_length=2048
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, and all its spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, input_dir, DOCUMENTS)
    base_spans = F.filter("spans", lambda span: span["base"])
    return docs.select(
        "doc_id", fit_span_classifier(docs).spans(col("text")).alias("spans")
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a model trained on four of five folds. Scores of at least 0.3 count as good."""
    docs = read_table(spark, input_dir, DOCUMENTS)
    held_out = in_fold("doc_id", folds=5, fold=0)
    model = fit_quality_model(
        docs, read_table(spark, input_dir, LABELS).where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds."""
    docs = read_table(spark, input_dir, DOCUMENTS)
    held_out = in_fold("doc_id", folds=4, fold=2)
    prediction = fit_language_model(docs.where(~held_out)).identify(col("text"))
    identified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    )
    return identified.select("doc_id", "held_out", "nearest.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return detect_contamination(
        read_table(spark, input_dir, DOCUMENTS), read_table(spark, input_dir, BENCHMARK)
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes (text plus 8 for the id), colocating identical texts."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, input_dir, DOCUMENTS).select(
        "doc_id",
        octet_length(text).alias("bytes"),
        crc32(text).alias("text_crc32"),
        sha2(text, 256).alias("sha"),
    )
    return assign_shards(docs, 24, group=col("sha"), size=col("bytes") + 8).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their five-word shingles, and keep the first of each cluster."""
    return near_duplicates(
        read_table(spark, input_dir, DOCUMENTS),
        MinHash(threshold=0.85, shingle_words=5),
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, by default in the shared folder, then read them back and return a page index."""
    archive_dir = archive_dir or make_unique_path(spark, "archives")
    write_warc(
        read_table(spark, input_dir, PAGES), archive_dir, captured_at=datetime.now(UTC)
    )
    return build_page_index(read_warc(spark, archive_dir))
