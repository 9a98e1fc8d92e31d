import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run_pipeline
from starloom.llm.packing import DEFAULT_TOKENIZER, TOKEN_ID_DTYPE
from starloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from starloom.session import measured
from tests.comparing import rows_of
from tests.llm.builders import make_df, random_text, with_colliding_columns

BENCHMARK_ITEM = random_text(900, 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 120) for doc_id in range(100, 160)}
# The low-quality text and the email address are synthetic test data.
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 120, "XYZ#$%!") for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} and a tail"}
CONTAMINATED_DOCS = {400: f"{random_text(400)} {BENCHMARK_ITEM} {random_text(401)}"}
PII_DOCS = {500: f"{random_text(500, 120)} ada@mail.test"}


def make_corpus_df(spark, rows):
    return make_df(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        DOCUMENTS.ddl,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        DOCUMENTS: make_corpus_df(
            spark,
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | PII_DOCS
            ).items(),
        ),
        LABELS: make_df(
            spark,
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
                if doc_id % 4
            ],
            LABELS.ddl,
        ),
        BENCHMARK: make_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.ddl),
    }
    for table, df in tables.items():
        df.write.parquet(str(corpus_dir / table.file_name))
    return str(corpus_dir)


def test_packed_sequences_contain_only_clean_documents(spark, folder):
    token_ids_by_doc = {}
    for doc_id, _, ids in rows_of(
        run_pipeline(spark, folder), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {500: f"{random_text(500, 120)} [EMAIL]"}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, CLEAN_DOCS[100]),
        (3, CLEAN_DOCS[101]),
        (3, CLEAN_DOCS[101]),
        (4, random_text(4, 100_000)),
    ]
    docs_df = with_colliding_columns(make_corpus_df(spark, edge_case_rows))
    for name, stage in STAGES:
        result_df = measured(stage(spark, docs_df, folder))
        assert {None, 3, 4} <= {doc_id for (doc_id,) in rows_of(result_df, "doc_id")}
        assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_handles_empty_input(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        make_df(spark, [], table.ddl).write.parquet(str(tmp_path / table.file_name))
    assert run_pipeline(spark, str(tmp_path)).collect() == []
