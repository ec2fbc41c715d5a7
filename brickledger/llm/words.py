"""Split a task's texts into words without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brickledger.llm.arrays import (
    group_sums,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    hash_integers,
)

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of very short texts also stay small.
_ROW_BYTES = 1 << 10

# Lookup tables marking which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 0x7F or bytes([value]).isalnum() for value in range(256))


class Words(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``offsets`` delimit each text's words. ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole texts, about ``chunk_bytes`` each, to bound a task's memory usage."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        run_starts(counts_to_offsets(row_sizes)[:-1] // chunk_bytes)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Iterate over ``texts`` in the chunks defined by ``chunk_slices``."""
    return (texts[chunk] for chunk in chunk_slices(texts, chunk_bytes))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating null texts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array over ``data``, delimited by consecutive ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of the bytes marked in ``word_bytes``."""
    data, offsets = utf8_buffers(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words_and_gaps = strings_from_buffers(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_offsets, starts, ends
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    data, offsets = utf8_buffers(strings)
    positions = concat_ranges(0, np.diff(offsets))
    return hash_integers(group_sums(hash_integers(positions << 8 | data), offsets))
