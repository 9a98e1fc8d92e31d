"""Words and shingles as 64-bit hashes, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that working memory follows ``text_bytes`` and the longest ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slices = (np.cumsum(sizes) - sizes) // text_bytes
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def hash_words(texts: pa.Array, *, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row, and the ``len(texts) + 1`` offsets at which the texts meet.

    Words are parted by ASCII white space, and A to Z are lower-cased. ``bare`` words are lower-cased
    in every script and lose all but their letters, marks and digits.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(lists.flatten())
    distinct = encoded.dictionary
    if bare:
        distinct = pc.replace_substring_regex(
            pc.utf8_lower(distinct), r"[^\pL\pM\pN]+", ""
        )
    spelled = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
    )
    words = hashes[encoded.indices.to_numpy()]
    blanks = np.flatnonzero(words == np.uint64(xxhash.xxh3_64_intdigest(b"")))
    offsets = lists.offsets.to_numpy()
    return np.delete(words, blanks), offsets - np.searchsorted(blanks, offsets)


def hash_words_per_text(texts: pa.Array, *, bare: bool = False) -> list[np.ndarray]:
    words, offsets = hash_words(texts, bare=bare)
    return [words[start:end] for start, end in zip(offsets, offsets[1:])]


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in order."""
    count = max(len(words) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for place in range(width):
        hashes += words[place : place + count]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
