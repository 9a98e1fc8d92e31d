"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the
last preserve their input columns, regardless of column names. Each stage handles nulls, empty and long
texts and duplicate rows as documented by its operator, and returns an empty result for an empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import decontaminate
from starloom.llm.minhash import MinHash, drop_near_duplicates
from starloom.llm.packing import pack_documents, assemble_sequences
from starloom.llm.pii import redact_documents
from starloom.llm.quality import fit_quality_model, filter_by_quality
from starloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table
from starloom.session import measured, get_or_create_session

SEQUENCE_LENGTH = 2048
# End-of-document token ID, also used to pad the last sequence.
END_ID = 1


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(
        docs,
        fit_quality_model(
            read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, LABELS)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, BENCHMARK))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in a packed sequence."""
    return pack_documents(docs, END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = measured(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as token sequences."
    )
    parser.add_argument(
        "input_dir",
        help="folder of the tables documents, labels and benchmark; only read",
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    chunks = run_pipeline(get_or_create_session("corpus pipeline"), args.input_dir)
    assemble_sequences(chunks, END_ID, SEQUENCE_LENGTH).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
