"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenises each partition and stores every document with its token offset within that
partition. Prefix sums over the partition totals make these offsets global, and the second pass splits
documents at multiples of the sequence length. Token data is never shuffled.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.expressions import sanitize_text
from starloom.llm.words import slice_batches
from starloom.session import measured

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 2**23
_MAX_CACHE_BYTES = 2**24
_BYTES_PER_CALL = 2**16
_TOKENISED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "part": pa.int32(),
        "before": pa.int64(),
    }
)
# UTF-8 leading bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class ByteLevelEncoder:
    """A byte-level BPE tokenizer that caches token ids per word, up to ``_MAX_CACHE_BYTES``.

    The pre-tokenizer always starts a new token at a space or newline that precedes a visible
    character, so texts can safely be split there and the per-word ids concatenated.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_plain or self._tokenizer.normalizer:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of token ids. Special token strings are treated as plain text."""
        data, text_offsets = _to_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        separator_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_word_start[
            separator_indices[_IS_WORD_START_BYTE[data[separator_indices + 1]]]
        ] = True
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(_from_buffers(data, word_offsets))
        ids, id_offsets = _to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _from_buffers(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Probe the cached words against the smaller set of input words to keep the hash table small.
        match_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(cache_misses)])
        if ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        self._tokenizer.encode_special_tokens = True
        id_chunks = [np.zeros(0, TOKEN_ID_DTYPE)]
        for batch in slice_batches(
            [pa.record_batch({"text": words.cast(pa.large_string())})], _BYTES_PER_CALL
        ):
            batch_words = batch["text"].to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch_words], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(id_chunks)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), _to_buffers(words)[1], side="right"
        )
        return _from_buffers(
            ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous data buffer and the zero-based offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per segment.

    Each document is its tokens followed by ``end_id``, ``doc_tokens`` in total. A segment's ``ids`` hold ``length``
    tokens from position ``start``, placed at ``offset`` in sequence ``sequence_id``. Every sequence except the
    last is full. Documents are packed in input partition and row order. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    A null or empty text produces only ``end_id``, and a long text can span many sequences. Every row is packed,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encoder = ByteLevelEncoder(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    end_id_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        partition_id = TaskContext.get().partitionId()
        running_total = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]).cast(pa.binary()), end_id_bytes, b""
            )
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            local_offsets = running_total + np.cumsum(token_counts) - token_counts
            running_total += token_counts.sum()
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    ids,
                    token_counts,
                    [partition_id] * len(batch),
                    local_offsets,
                ],
                _TOKENISED_SCHEMA,
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    schema = "doc_id long, ids binary, doc_tokens long, part int, before long"
    tokenised_df = measured(
        texts.mapInArrow(tokenise_partition, schema), compression="zstd"
    )
    docs_with_offsets = tokenised_df.join(
        broadcast(_compute_partition_offsets(tokenised_df)), "part"
    )

    doc_start = col("part_offset") + col("before")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", position, lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        )
    )
    sequence_start = col("sequence_id") * sequence_length
    start = greatest(doc_start, sequence_start) - doc_start
    length = least(doc_end, sequence_start + sequence_length) - doc_start - start
    return docs_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
    )


def _compute_partition_offsets(tokenised_df: DataFrame) -> DataFrame:
    """Compute each partition's global token offset, with one row per first-pass task."""
    totals = sorted(tokenised_df.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets = list(accumulate((num_tokens for _, num_tokens in totals), initial=0))[:-1]
    columns = {
        "part": pa.array([partition_id for partition_id, _ in totals], pa.int32()),
        "part_offset": pa.array(offsets, pa.int64()),
    }
    return tokenised_df.sparkSession.createDataFrame(pa.table(columns))


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, the unpadded count ``tokens`` and document ``boundaries``."""
    segment_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment_struct)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            ids,
            sequence_length * TOKEN_ID_DTYPE.itemsize,
            lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
