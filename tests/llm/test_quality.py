import zlib

import pytest
from pyspark.sql.functions import col, expr

from starloom.llm.quality import fit_quality_model, filter_by_quality
from starloom.llm.queries import quality_scores
from starloom.llm.tables import DOCUMENTS, LABELS, read_table
from tests.comparing import rows_of
from tests.llm.builders import (
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)


def make_corrupted_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return random_text(seed, num_words, "XYZ#$%!")


def labels(spark, rows):
    return with_colliding_columns(make_df(spark, rows, "doc_id long, quality int"))


def score_texts(spark, model, texts) -> list[float]:
    return [
        row[1]
        for row in rows_of(
            make_documents_df(spark, enumerate(texts)).select(
                "doc_id", model.score(col("text"))
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (seed, random_text(seed) if seed % 2 else make_corrupted_text(seed))
        for seed in range(200)
    ]
    doc_rows += [(1, None), (None, "x"), (300, "")]
    label_rows = [
        *((seed, seed % 2) for seed in range(200)),
        (3, 1),
        (4, 1),
        (None, 1),
        (5, None),
        (300, 1),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, doc_rows),
        labels(spark, label_rows),
        sample_per_class=80,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    input_dir = sample_dir / "sf0.1"
    true_labels = dict(read_sample_rows(input_dir, "labels", "doc_id", "quality"))
    rows = rows_of(quality_scores(spark, str(input_dir)))
    assert len(rows) == 10_000
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    input_dir = str(sample_dir / "sf0.001")
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    read_table(spark, input_dir, LABELS).withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / LABELS.file_name))
    read_table(spark, input_dir, DOCUMENTS).repartition(3).write.parquet(
        str(tmp_path / DOCUMENTS.file_name)
    )
    assert rows_of(quality_scores(spark, str(tmp_path))) == rows_of(
        quality_scores(spark, input_dir)
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    clean_score, corrupted_score = score_texts(
        spark,
        model,
        [
            random_text(500, 100_000),
            f"{random_text(500, 2000)} {make_corrupted_text(501, 100_000)}",
        ],
    )
    assert clean_score > 0.7 and corrupted_score < 0.3


def test_handles_edge_case_rows(spark, model):
    null_score, empty_score = score_texts(spark, model, [None, ""])
    assert 0 <= null_score == empty_score <= 1
    docs_df = make_documents_df(
        spark,
        [
            (None, random_text(600)),
            (1, random_text(601)),
            (1, random_text(601)),
            (2, make_corrupted_text(602)),
        ],
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows_of(
        filtered_df, "doc_id"
    ) == [(None,), (1,), (1,)]
    assert filter_by_quality(make_documents_df(spark, []), model).collect() == []


def test_keeps_all_documents_with_no_labels_or_single_class(spark):
    docs_df = make_documents_df(
        spark, [(seed, random_text(seed)) for seed in range(30)]
    )
    assert score_texts(
        spark,
        fit_quality_model(make_documents_df(spark, []), labels(spark, [])),
        [random_text(1), None],
    ) == [0.5, 0.5]
    single_class_model = fit_quality_model(
        docs_df, labels(spark, [(seed, 1) for seed in range(30)])
    )
    assert filter_by_quality(docs_df, single_class_model).count() == 30
