from __future__ import annotations

from fraudmart.llm import queries
from fraudmart.llm.lines import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    create_docs_df,
    generate_text,
)
from tests.support.tables import to_multiset

FOOTER = "All rights reserved by the Café Company."


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(queries.line_dedup, spark, f"{data_root}/sf0.01")


def test_handles_skewed_lines_and_edge_case_texts(spark, as_if_large, tmp_path):
    texts = [
        f"{FOOTER}\n{generate_text(seed % 70, 9)}\n\n {FOOTER.lower()}\r"
        for seed in range(300)
    ]
    rows = list(enumerate([f"{FOOTER}\nkept\n" * 20_000, *EDGE_CASE_TEXTS * 5, *texts]))
    create_docs_df(spark, rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    assert_query_matches_sql(queries.line_dedup, spark, str(tmp_path))


def test_line_matching_applies_normalisation_and_min_length(spark):
    assert len(FOOTER) == 40
    short = FOOTER[1:]
    accented = FOOTER.replace("é", "É")
    rows = [
        (1, f"a\n\t{FOOTER} \nb\n{short}"),
        (2, f"{FOOTER.lower()}\n{FOOTER}\n{short}"),
        (3, f"{FOOTER}\n{FOOTER}\n{short}"),
        (4, f"{accented}\n{accented}\n{accented}"),
    ]
    expected = [
        (1, f"a\nb\n{short}", 4, 1),
        (2, short, 3, 2),
        (*rows[2], 3, 0),
        (*rows[3], 3, 0),
    ]
    assert to_multiset(
        drop_repeated_lines(create_docs_df(spark, rows), min_documents=3)
    ) == to_multiset(expected)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, f"{FOOTER}\na"), (1, f"{FOOTER}\na"), (1, f"b\n{FOOTER}"), (2, FOOTER)]
    rows += [(None, FOOTER), (3, None)]
    docs_df = create_docs_df(spark, rows, dropped=["d"] * 6, n_lines=["n"] * 6)
    expected = [(1, "a", "d", 2, 1), (1, "a", "d", 2, 1), (1, "b", "d", 2, 1)]
    expected += [
        (2, FOOTER, "d", 1, 0),
        (None, FOOTER, "d", 1, 0),
        (3, None, "d", 1, 0),
    ]
    assert to_multiset(drop_repeated_lines(docs_df, min_documents=2)) == to_multiset(
        expected
    )
    assert (
        drop_repeated_lines(docs_df, min_documents=3).where("n_dropped > 0").isEmpty()
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_docs_df(spark, [])).isEmpty()
