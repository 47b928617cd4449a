from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm.words import Words, hash_ngrams, slice_bounds
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x85\xa0é\x00🙂", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.joined().to_pylist() == [" ".join(words_of(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, length):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [
        (doc_index, " ".join(doc_words[start : start + length]).encode())
        for doc_index, doc_words in enumerate(map(words_of, texts))
        for start in range(max(len(doc_words) - length + 1, min(len(doc_words), 1)))
    ]
    shingles = list(words.phrases(*words.shingles(length)))
    hashes, doc_indices = words.shingle_hashes(length)
    assert list(zip(doc_indices, shingles, strict=True)) == expected
    assert (
        len(set(hashes))
        == len(set(shingles))
        == len(set(zip(hashes, shingles, strict=True)))
    )


def test_ngram_hash_depends_on_exactly_the_values_in_its_window():
    values = np.arange(120, dtype=np.uint64)
    changed = values.copy()
    changed[60] = 999
    diff_indices = np.flatnonzero(hash_ngrams(values, 49) != hash_ngrams(changed, 49))
    assert diff_indices.tolist() == list(range(12, 61))


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "x" * 25, "", "abcd", "abcdefgh", "z"])
    assert list(slice_bounds(texts, 10)) == [(0, 3), (3, 5), (5, 6), (6, 7)]
    assert not list(slice_bounds(texts[:0]))
