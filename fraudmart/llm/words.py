"""Cutting a batch of texts into words and hashing runs of them, as whole arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from a text are some twenty times its size, so batches are worked on in slices.
SLICE_BYTES = 1 << 20

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


def slice_bounds(
    texts: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most_bytes`` of text each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    firsts = find_run_starts((np.cumsum(sizes) - sizes) // most_bytes)
    return pairwise([*firsts.tolist(), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of their ``text`` column; none of the slices is empty."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], most_bytes):
            yield batch[start:end]


def buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all the texts, without copying it, and the offsets of each text's."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The index of the first row of each run of equal rows."""
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive ranges with these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _HASH_MULTIPLIERS[0] + right
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS[1:], strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, in about log2(length) steps."""
    if length == 1:
        return hashes
    half = length // 2
    halves = hash_ngrams(hashes, length - half)
    return combine_hashes(halves[:-half], halves[half:])


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array: text i has ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split at spaces and the characters from tab to carriage return. Null has no words."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        padded = cls(
            pieces.flatten(), lengths_to_offsets(pieces.value_lengths().to_numpy())
        )
        return padded.only(pc.binary_length(padded.flat).to_numpy() > 0)

    def only(self, kept: np.ndarray) -> Words:
        """The same texts with only the words that the mask keeps."""
        if kept.all():
            return self
        dropped_before = np.searchsorted(np.flatnonzero(~kept), self.offsets)
        return Words(self.flat.filter(kept), self.offsets - dropped_before)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, made from its length and each eight of its bytes."""
        content, offsets = buffers(self.flat)
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(content), "<u8", padded, strides=(1,))
        sizes = np.diff(offsets)
        chunks = (sizes + 7) // 8
        skipped = 8 * concat_ranges(np.zeros_like(chunks), chunks)
        values = eight_bytes_at[np.repeat(offsets[:-1], chunks) + skipped]
        bounds = lengths_to_offsets(chunks)
        # The last chunk of a word reaches into the next word, whose bytes are shifted out.
        values[bounds[1:] - 1] <<= (8 * (-sizes % 8)).view(np.uint64)
        sums = np.add.reduceat(
            combine_hashes(skipped.view(np.uint64), values), bounds[:-1]
        )
        return combine_hashes(sizes.view(np.uint64), sums)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the length of each shingle. A shorter text is one shingle."""
        lengths = np.minimum(self.counts, length)
        per_text = np.where(self.counts > 0, self.counts - lengths + 1, 0)
        return concat_ranges(self.offsets[:-1], per_text), np.repeat(lengths, per_text)

    def shingle_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each shingle, and the number of the text that it belongs to."""
        firsts, lengths = self.shingles(length)
        hashes = np.empty(len(firsts), np.uint64)
        hashes[lengths == length] = hash_ngrams(self.hashes, length)[
            firsts[lengths == length]
        ]
        for size in np.unique(lengths[lengths < length]).tolist():
            short = lengths == size
            words = self.hashes[concat_ranges(firsts[short], lengths[short])]
            hashes[short] = hash_ngrams(words, size)[::size]
        return hashes, self.owners[firsts]

    def phrases(self, firsts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """The UTF-8 of each of the given runs of words, joined by single spaces."""
        everything = Words(self.flat, np.array([0, len(self.flat)])).joined()
        content = everything.cast(pa.large_binary())[0].as_py()
        starts = lengths_to_offsets(pc.binary_length(self.flat).to_numpy() + 1)
        bounds = zip(
            starts[firsts].data, (starts[firsts + lengths] - 1).data, strict=True
        )
        return (content[start:end] for start, end in bounds)

    def joined(self) -> pa.Array:
        """Each text as its words with single spaces between them."""
        lists = pa.LargeListArray.from_arrays(self.offsets, self.flat)
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
