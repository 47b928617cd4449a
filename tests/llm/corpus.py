"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fraudmart.plain_sql import get_query_sql
from tests.support.tables import to_multiset

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "ÄÖÜ İstanbul straße 漢字 🙂 no\xa0break nul\x00byte\x1cstill-one\x85word",
    "\n\nlines\r\n\x0b\x0cand feeds\n",
    "x" * 50_000,
    "again " * 3_000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, changes=1):
    """Return the text with up to ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def create_docs_df(spark, rows, num_partitions=3, **extra_columns):
    """Create a DataFrame from (doc_id, text) pairs, with extra string columns given as lists."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def sample(data_root, table, scale="sf0.01"):
    return pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()


def brute_force_components(ids, has_edge):
    """Map each ID to the smallest ID in its connected component by checking every pair."""
    components = {node: {node} for node in ids}
    for left, right in combinations(ids, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_query_matches_sql(query, spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_query_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
