from __future__ import annotations

import pytest

from fraudmart.llm import queries, substrings
from fraudmart.llm.steps import settle
from fraudmart.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    create_docs_df,
    replace_random_words,
    generate_text,
    words_of,
)
from tests.support.tables import to_multiset


def reference_substring_dedup(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = words_of(text)
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        result.append(
            (
                doc_id,
                tuple(w for n, w in enumerate(words) if n not in removed),
                len(removed),
            )
        )
        seen.update(ngrams)
    return result


def assert_dedup_matches_reference(spark, texts, window):
    rows = list(enumerate(texts))
    actual = remove_repeated_spans(create_docs_df(spark, rows), window).collect()
    expected = reference_substring_dedup(rows, window)
    assert any(
        remaining_words and n_removed for _, remaining_words, n_removed in expected
    )
    assert to_multiset(
        (r.doc_id, tuple(words_of(r.text)), r.n_removed) for r in actual
    ) == to_multiset(expected)


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(queries.substring_dedup, spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 40), (9, 2)])
def test_handles_ngram_graph_with_branches_and_cycles(spark, window, vocabulary):
    texts = [generate_text(seed, seed % 40, vocabulary) for seed in range(80)]
    assert_dedup_matches_reference(
        spark, [*texts, "a b " * 30, "b a " * 9, "a " * 20], window
    )


def test_handles_frequent_passage_and_edge_case_texts(spark, as_if_large):
    passage = generate_text(0, 130)
    texts = [
        f"{generate_text(n, n % 9)} {replace_random_words(passage, n, n % 3)} {generate_text(-n, 5)}"
        for n in range(1, 120)
    ]
    below_threshold = generate_text(500, 49)
    at_threshold = generate_text(501, 50)
    texts += [
        f"a {below_threshold} b",
        f"c {below_threshold} d",
        at_threshold,
        f"e {at_threshold} f",
        *EDGE_CASE_TEXTS * 2,
    ]
    assert_dedup_matches_reference(spark, texts, window=50)


def test_nonbranching_passage_yields_single_span_with_source(spark):
    passage = generate_text(1, 400)
    rows = [
        (4, f"x y {passage} z"),
        (9, f"{passage} {generate_text(2, 80)}"),
        (11, generate_text(3, 90)),
    ]
    spans_df = find_repeated_spans(create_docs_df(spark, rows)).drop("row_key")
    assert to_multiset(spans_df) == to_multiset([(9, 0, 400, 4, 2)])


def test_cycle_within_duplicate_passage_creates_junction(spark):
    cyclic_text = f"{generate_text(1, 120)} {'tick tock ' * 60}{generate_text(2, 120)}"
    spans = find_repeated_spans(
        create_docs_df(spark, [(1, cyclic_text), (2, cyclic_text)])
    ).collect()
    assert {span.start + n for span in spans for n in range(span.length)} == set(
        range(360)
    )
    assert any(
        span.source_start < span.start for span in spans
    ), "laps share the first as source"


def test_junction_search_receives_only_endpoints_and_branches_of_duplicates(
    spark, monkeypatch
):
    materialized = {}
    monkeypatch.setattr(
        substrings,
        "settle",
        lambda df, name: materialized.setdefault(name, settle(df, name)),
    )
    original = generate_text(1, 5_000)
    texts = [*[original] * 19, replace_random_words(original, 1)]
    assert_dedup_matches_reference(spark, texts, window=50)
    assert materialized["visits"].count() <= 150 * len(texts)


def test_handles_whitespace_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c"),
        *[(2, "\tx\na  b\nc y\n")] * 2,
        (2, "a b c z"),
    ]
    rows += [(None, "a b c p q r"), (3, "p q r"), (4, None), (5, "a b c")]
    docs_df = create_docs_df(spark, rows, spans=["s"] * 9, n_removed=["n"] * 9)
    expected = [
        (1, "a b c a b c", 0),
        (1, "a b c", 0),
        *[(2, "\tx\ny\n", 3)] * 2,
        (2, "z", 3),
    ]
    expected += [(None, "a b c p q r", 0), (3, "p q r", 0), (4, None, 0), (5, "", 3)]
    assert to_multiset(remove_repeated_spans(docs_df, 3)) == to_multiset(
        (i, text, "s", n) for i, text, n in expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(create_docs_df(spark, [])).isEmpty()
