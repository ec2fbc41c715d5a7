"""Batch tokenization of a task's texts with a ``tokenizers`` tokenizer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from brickledger.llm.arrays import counts_to_offsets, concat_ranges
from brickledger.llm.words import strings_from_buffers, utf8_buffers

_MAX_REMEMBERED_PIECES = 1_000_000
_PIECES_PER_CALL = 4096

# Each of these bytes starts a new token when it follows a letter.
_WORD_ENDS = b"\n.,:;!?"

# Pieces matching this pattern can be concatenated without changing their tokenization.
_PLAIN_WORD = r"^ [\p{L}\p{N}]+$"

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level tokenizers never merge across word boundaries, so texts are split at those boundaries
    and each distinct piece is tokenized once and cached, which is many times faster. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.id_count = max(vocab.values()) + 1
        self._starts_word = np.zeros(self.id_count, bool)
        self._starts_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token[:1] == _BYTE_LEVEL_SPACE
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._keeps_words_apart():
            ids = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids), counts_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = utf8_buffers(texts)
        is_boundary = np.append(_word_boundary_mask(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = strings_from_buffers(data, boundaries).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and not any(
                set(token.content.encode()) & set(b" " + _WORD_ENDS)
                for token in added_tokens
            )
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``pieces``, encoding and caching any misses."""
        if len(self._pieces) > _MAX_REMEMBERED_PIECES:
            self._forget()
        cache_indices = np.array(pc.index_in(pieces, self._pieces).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.array(pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD))
        encoded = [(self._ids, np.diff(self._offsets))]
        for group, encode in [
            (misses[is_word], self._as_one_text),
            (misses[~is_word], self._one_by_one),
        ]:
            new_pieces = pieces.take(group)
            cache_indices[group] = len(self._pieces) + np.arange(len(group))
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            for start in range(0, len(new_pieces), _PIECES_PER_CALL):
                encoded.append(encode(new_pieces[start : start + _PIECES_PER_CALL]))
        ids, counts = zip(*encoded)
        self._ids, self._offsets = np.concatenate(ids), counts_to_offsets(
            np.concatenate(counts)
        )
        return cache_indices

    def _as_one_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and counts for plain words. A leading space marks each first token."""
        ids = self._ids_of(utf8_buffers(words)[0].tobytes().decode())
        return ids, np.diff(np.flatnonzero(self._starts_word[ids]), append=len(ids))

    def _one_by_one(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        piece_list = pieces.to_pylist()
        encoded = self._tokenizer.encode(
            piece_list, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(encoded.word_ids, minlength=len(piece_list))
        return np.array(encoded.ids, np.uint32), counts

    def _ids_of(self, text: str) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ``_WORD_ENDS`` bytes after ASCII letters and spaces after non-whitespace."""
    mask = np.zeros(len(data), bool)
    ends = np.flatnonzero(np.any([data[1:] == end for end in _WORD_ENDS], axis=0)) + 1
    lowercased = data[ends - 1] | 0x20
    mask[ends] = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    lead_byte = data[spaces - 3]
    may_be_whitespace = (data[spaces - 2] == 0xC2) | (
        (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    mask[spaces] = (data[spaces - 1] > ord(" ")) & ~may_be_whitespace
    return mask
