import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    ByteLevelEncoder,
    pack_documents,
    assemble_sequences,
)
from starloom.llm.queries import packed_pieces
from tests.comparing import rows_of
from tests.llm.builders import make_documents_df, random_text, read_sample_rows
from tests.plans import get_query_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "7",
    "é",
    "語",
    "\0",
    "!",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces_df, sequence_length: int) -> None:
    position = 0
    for sequence_id, offset, length in rows_of(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert (sequence_id, offset) == divmod(position, sequence_length)
        assert 0 < length <= sequence_length - offset
        position += length


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(["not part of the slice", *texts])[1:])
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded.to_pylist()
    ] == list(map(ids_of, texts))


def test_every_sample_token_is_packed_exactly_once(spark, sample_dir, ids_of):
    input_dir = sample_dir / "sf0.01"
    expected = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in read_sample_rows(input_dir, "documents", "doc_id", "text")
    }
    pieces_df = packed_pieces(spark, str(input_dir))
    token_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in rows_of(pieces_df):
        assert (start, doc_tokens) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_contiguous(pieces_df, 2048)
    assert "Exchange hashpartitioning" not in get_query_plan(pieces_df)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(4, 30_000)),
        (5, "a" * 50_000),
    ]
    rows += [
        (6, "<|endoftext|> is only text"),
        (7, " " * 3000),
        *((seed, random_text(seed)) for seed in range(10, 50)),
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows).repartition(5), end_id=50256, sequence_length=100
    )
    assert_contiguous(pieces_df, 100)

    sequences = rows_of(
        assemble_sequences(pieces_df, pad_id=60000, sequence_length=100)
    )
    assert all(
        len(ids) == 400 and sum(piece.length for piece in boundaries) == unpadded_length
        for _, ids, unpadded_length, boundaries in sequences
    )
    token_stream = np.frombuffer(
        b"".join(ids for _, ids, *_ in sequences), TOKEN_ID_DTYPE
    )
    *tokenized_docs, padding = np.split(
        token_stream, np.flatnonzero(token_stream == 50256) + 1
    )
    assert sorted(ids[:-1].tolist() for ids in tokenized_docs) == sorted(
        ids_of(text) for _, text in rows
    )
    assert len(padding) < 100 and (padding == 60000).all()


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), end_id=1), pad_id=0
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
