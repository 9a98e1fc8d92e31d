import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from starloom.llm.language import fit_language_model
from starloom.llm.queries import document_languages
from starloom.llm.tables import DOCUMENTS, read_table
from tests.comparing import rows_of
from tests.llm.builders import (
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

# Synthetic languages; "bb" uses two scripts (Latin and Cyrillic).
ALPHABETS = [("aa", "abcdefg"), ("bb", "mnopqrs"), ("bb", "абвгдеж")]


def make_labelled_df(spark, rows):
    return with_colliding_columns(make_df(spark, rows, "lang string, text string"))


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text"))
    )
    return [tuple(prediction) for _, prediction in rows_of(predictions_df)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS
        for seed in range(30)
    ]
    edge_case_rows = [
        rows[0],
        (None, random_text(1, 200, "tuvwxyz")),
        ("aa", None),
        ("cc", "123"),
        ("cc", ""),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows + edge_case_rows), sample_per_language=40
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    input_dir = sample_dir / "sf0.01"
    true_langs = dict(read_sample_rows(input_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, str(input_dir))
    rows = rows_of(result_df)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_langs)
    ]
    assert all(0 <= score <= 1 for _, _, _, score, _ in rows)
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, *_ in rows
                if held_out
            ]
        )
        > 0.97
    )
    assert np.mean([rejected for *_, rejected in rows]) < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    input_dir = str(sample_dir / "sf0.001")
    relabelled_lang = expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = (
        read_table(spark, input_dir, DOCUMENTS)
        .withColumn("lang", relabelled_lang)
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / DOCUMENTS.file_name))
    assert rows_of(document_languages(spark, str(tmp_path))) == rows_of(
        document_languages(spark, input_dir)
    )


def test_identifies_language_in_each_script_and_rejects_unknown_language(spark, model):
    unseen_texts = [random_text(99, 200, alphabet) for _, alphabet in ALPHABETS]
    *known, unknown = predict_languages(
        spark, model, [*unseen_texts, random_text(1, 200, "tuvwxyz")]
    )
    assert [(lang, rejected) for lang, _, rejected in known] == [
        (lang, False) for lang, _ in ALPHABETS
    ]
    assert [score for _, score, _ in known] == pytest.approx(
        [known[0][1]] * 3, abs=0.08
    )
    assert unknown[0] in ("aa", "bb") and unknown[2]


def test_handles_edge_case_texts(spark, model):
    mostly_bb_text = (
        f"{random_text(1, 500, 'abcdefg')} {random_text(2, 100_000, 'mnopqrs')}"
    )
    *no_letters, single_letter, uppercase, long_text = predict_languages(
        spark, model, [None, "", "12 ½ _!", "a", "АБВ ГДЕ", mostly_bb_text]
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert (single_letter[0], uppercase[0], long_text[0]) == ("aa", "bb", "bb")
    assert predict_languages(spark, model, []) == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    assert (
        predict_languages(
            spark,
            fit_language_model(
                make_labelled_df(spark, [("zz", "same"), ("yy", "same")])
            ),
            ["same"],
        )[0][0]
        == "yy"
    )
    assert predict_languages(
        spark, fit_language_model(make_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0, True)]


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="centroids"):
        fit_language_model(
            make_labelled_df(spark, [(str(i), "text") for i in range(300)])
        )
