from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudmart.llm import packing, queries
from fraudmart.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_text, sample
from tests.support.tables import to_multiset

FRAGMENTS = [" ", "  ", "\n", "\t", "\xa0", "\u2003", "\x85", "\x1c"]
FRAGMENTS += [
    "'s",
    "'",
    "the",
    "é",
    "7",
    ".",
    "—",
    "漢",
    "あ",
    "🙂",
    "<|endoftext|>",
    "<|",
    "\x00",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")
    )


def reference_token_ids(tokenizer_file, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_distinct_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert packing.first_fit(lengths, 20) == expected


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="longer"):
        packing.first_fit([3, 21], 20)


def test_query_packs_every_token_once_with_little_padding(
    spark, data_root, tokenizer_file
):
    docs = sample(data_root, "documents")
    token_ids = reference_token_ids(tokenizer_file, (row["text"] for row in docs))
    expected = [
        (
            row["doc_id"],
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
            len(doc_tokens),
        )
        for row, doc_tokens in zip(docs, token_ids, strict=True)
        for start in range(0, len(doc_tokens), 1024)
        for chunk in [doc_tokens[start : start + 1024]]
    ]
    chunks = (
        queries.packed_pieces(spark, f"{data_root}/sf0.01").orderBy("offset").collect()
    )
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert offsets == [chunk.offset for chunk in sequence] and end <= 1024
    assert sum(map(len, token_ids)) / (1024 * len(sequences)) > 0.98


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(1, 30))] * 3,
    ]
    docs_df = create_docs_df(spark, rows, start=["clash"] * len(rows))
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(docs_df, tokenizer_file, 64), 64, group_pieces=40
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    unpacked = [
        (
            chunk.doc_id,
            chunk.start,
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed_df.collect()
    ]
    token_ids = reference_token_ids(tokenizer_file, (text for _, text in rows))
    assert to_multiset(unpacked) == to_multiset(
        (doc_id, start, np.array(doc_tokens[start : start + 64], "<u4").tobytes())
        for (doc_id, _), doc_tokens in zip(rows, token_ids, strict=True)
        for start in range(0, len(doc_tokens), 64)
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        )


def test_layout_depends_on_seed_but_not_partitioning(spark):
    chunks_df = spark.range(600).selectExpr(
        "id % 500 AS doc_id", "1 + id % 50 AS length", "1 AS lot"
    )
    layouts = [
        to_multiset(
            packing.pack_sequences(
                chunks_df.repartition(num_partitions), 64, group_pieces=100, seed=seed
            )
        )
        for num_partitions, seed in [(1, 0), (5, 0), (5, 1)]
    ]
    assert layouts[0] == layouts[1] != layouts[2]


def test_sequences_follow_curriculum_order(spark):
    chunks_df = spark.range(600).selectExpr(
        "id AS doc_id", "1 + id % 50 AS length", "-id AS position"
    )
    packed_df = packing.pack_sequences(
        chunks_df, 64, group_pieces=100, order="position"
    ).orderBy("sequence_id")
    assert [row.doc_id // 100 for row in packed_df.collect()] == [
        n // 100 for n in range(600)
    ][::-1]


def test_handles_empty_input(spark):
    assert queries.build_packing_layout(create_docs_df(spark, [])).isEmpty()
