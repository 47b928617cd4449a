"""Batch tokenization with a ``tokenizers`` definition, encoding each distinct word only once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from fraudmart.llm.words import buffers, lengths_to_offsets, slice_bounds

_WORDS_PER_RUN = 64
_ENCODE_BATCH_BYTES = 1 << 14
# Lead bytes of characters that are guaranteed not to be whitespace. In UTF-8, all non-ASCII
# whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer always splits at a space that precedes a visible character. Texts are
    split there, and only the distinct pieces are encoded. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.by_word = _splits_at_word_boundaries(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Null texts produce no tokens."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            encoded = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        pieces, piece_offsets = _split_before_words(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[piece_offsets]

    def _ids(self, *texts: str) -> np.ndarray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's token ids by encoding runs of words and splitting by byte length."""
        content, offsets = buffers(pieces)
        # A piece can be appended to any other unless it starts a text, which could be a lone space.
        is_run_start = ~_flag_word_starts(content)[offsets]
        is_run_start[:-1] |= np.diff(offsets) == 1
        is_run_start[::_WORDS_PER_RUN] = True
        runs = _to_string_array(content, offsets[is_run_start])
        bounds = slice_bounds(runs, _ENCODE_BATCH_BYTES)
        ids = np.concatenate(
            [
                self._ids(),
                *(self._ids(*runs[start:end].to_pylist()) for start, end in bounds),
            ]
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word starts without copying. Return the pieces and per-text offsets."""
    content, offsets = buffers(texts)
    is_boundary = _flag_word_starts(content)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_string_array(content, boundaries), np.searchsorted(boundaries, offsets)


def _flag_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0..len(content) marking spaces followed by a visible character."""
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_word_start = np.zeros(len(content) + 1, dtype=bool)
    is_word_start[spaces] = _IS_VISIBLE_LEAD_BYTE[content[spaces + 1]]
    return is_word_start


def _to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    count = len(offsets) - 1
    return pa.LargeStringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(content)
    )
