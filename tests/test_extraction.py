from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from fraudmart import schema
from fraudmart.functions.times import end_of_day, timestamp_ntz_literal
from fraudmart.plans import control, dimensions, export, facts, staging
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.sources import extract, feeds
from fraudmart.sources.extract import CARD_SOURCE
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import to_multiset, create_df

WATERMARK = datetime(2024, 3, 10)


def march_date(day):
    return day and date(2024, 3, day)


@pytest.mark.parametrize(
    ("dates", "inclusive", "taken", "next_mark"),
    [
        (
            {"a": (10, None), "b": (11, None), "c": (1, 12), "d": (20, 5)},
            False,
            "bc",
            12,
        ),
        ({"a": (10, None), "b": (9, None), "c": (None, None)}, False, "", 10),
        ({"a": (10, None), "b": (9, None), "c": (None, None)}, True, "a", 10),
        ({"a": (None, None), "b": (None, None)}, False, "ab", 10),
        ({"a": (3, None)}, False, "", 3),
        ({}, False, "", 10),
    ],
    ids=[
        "after the mark",
        "on the mark",
        "inclusive",
        "undated",
        "mark moves back",
        "empty",
    ],
)
def test_stage_sources_filters_rows_and_updates_watermark(
    spark, dates, inclusive, taken, next_mark
):
    rows = [
        {
            "card_num": card,
            "create_dt": march_date(created),
            "update_dt": march_date(updated),
        }
        for card, (created, updated) in dates.items()
    ]
    sources = {
        CARD_SOURCE: CARD_SOURCE.conform(create_df(spark, schema.SRC_CARDS, rows))
    }
    draft = Warehouse.temporary(spark).draft()
    draft.replace(
        schema.STG_CARDS, create_df(spark, schema.STG_CARDS, [{"card_num": "stale"}])
    )
    control.set_watermarks(draft, {"cards": WATERMARK}, WATERMARK)
    staging.stage_sources(draft, sources, WATERMARK, inclusive)
    assert sorted(
        row.card_num for row in draft.read(schema.STG_CARDS).collect()
    ) == list(taken)
    assert control.marks(draft)["cards"] == datetime(2024, 3, next_mark)


def test_extracts_same_day_change_after_watermark(spark, tmp_path):
    watermark = datetime(2024, 3, 31, 2, 30)
    update_times = {
        "before": watermark.replace(hour=1),
        "on": watermark,
        "after": watermark.replace(minute=45),
    }
    cards_df = spark.createDataFrame(
        [
            (card, "A1", date(2024, 1, 1), updated_at)
            for card, updated_at in update_times.items()
        ],
        "card_num string, account string, create_dt date, update_dt timestamp_ntz",
    )
    cards_df.write.parquet(f"{tmp_path}/src_cards.parquet")
    draft = Warehouse.temporary(spark).draft()
    control.set_watermarks(draft, {"cards": watermark}, watermark)
    sources = extract.read_sources(Dataset(spark, str(tmp_path)), [CARD_SOURCE])
    for expected_cards in (["after"], []):
        staging.stage_sources(draft, sources, watermark)
        assert [
            row.card_num for row in draft.read(schema.STG_CARDS).collect()
        ] == expected_cards
        assert control.marks(draft)["cards"] == update_times["after"]


def test_export_joins_dimensions_and_emits_each_change_once(spark):
    watermark = datetime(2024, 3, 15, 1)
    after_watermark = datetime(2024, 3, 15, 9)
    cards = [
        ("C1", "A1", None),
        ("C2", "A2", watermark),
        ("C3", "A9", after_watermark),
        ("C4", None, None),
    ]
    rows_by_table = {
        schema.CARDS: [
            dict(zip(("card_num", "account_num", "update_dt"), c)) for c in cards
        ],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}, {"account_num": "A2"}],
    }
    sources = {
        table: create_df(spark, table, rows) for table, rows in rows_by_table.items()
    }
    client_rows = [{"client_id": "K1", "phone": "7", "create_dt": march_date(16)}]
    sources[schema.CLIENTS] = create_df(spark, schema.SRC_CLIENTS, client_rows)
    target = Warehouse.temporary(spark)
    assert to_multiset(
        export.export_owner_changes(sources, target, watermark)
    ) == to_multiset(
        [
            ("C1", "A1", None, "K1", None, None, "7", datetime(2024, 3, 16)),
            ("C3", "A9", None, None, None, None, None, after_watermark),
        ]
    )
    assert (
        dict(target.read(export.EXPORT_WATERMARKS).collect())[schema.CARDS.name]
        == after_watermark
    )
    assert export.export_owner_changes(sources, target, watermark).isEmpty()


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="src_clients"):
        extract.read_sources(Dataset(spark, str(tmp_path)))


def test_sources_are_resolved_from_catalog(spark, awkward, tmp_path, request):
    def create_database(database, sources):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
        request.addfinalizer(lambda: spark.sql(f"DROP DATABASE {database} CASCADE"))
        for source in sources:
            source_df = Dataset(spark, awkward).read(source.table)
            source_df.write.saveAsTable(f"{database}.{source.name}")

    def resolve_database(**options):
        return (
            extract.find_sources(spark, **options)[CARD_SOURCE]
            .inputFiles()[0]
            .split("/")[-3]
        )

    create_database("archive", [CARD_SOURCE])
    with pytest.raises(LookupError):
        resolve_database()
    create_database("bank", extract.SOURCES)
    assert resolve_database() == "bank"
    create_database("public", extract.SOURCES)
    assert (resolve_database(), resolve_database(database="bank")) == ("public", "bank")
    with pytest.raises(LookupError):
        resolve_database(database="archive")


def test_load_steps_are_idempotent(spark, awkward):
    dataset = Dataset(spark, awkward)
    draft = create_sandbox(dataset).draft()
    staged_df = staging.stage_transactions(
        draft, dataset.read(schema.FEED_TRANSACTIONS)
    )
    terminals_df = feeds.clean_terminals(dataset.read(schema.FEED_TERMINALS))

    def run_load_steps(load_time):
        clients_df = dataset.read(schema.SRC_CLIENTS)
        dimensions.merge_into(
            draft, schema.CLIENTS, clients_df, timestamp_ntz_literal(load_time)
        )
        dimensions.merge_into(
            draft, schema.TERMINALS, terminals_df, end_of_day("file_dt")
        )
        facts.append_blacklist(
            draft, feeds.clean_blacklist(dataset.read(schema.FEED_BLACKLIST))
        )
        facts.append_transactions(draft, staged_df)
        tables = (
            schema.CLIENTS,
            schema.TERMINALS,
            schema.BLACKLIST,
            schema.TRANSACTIONS,
        )
        return [to_multiset(draft.read(table)) for table in tables]

    assert run_load_steps(datetime(2024, 4, 1)) == run_load_steps(datetime(2024, 4, 2))
