from __future__ import annotations

from datetime import date, datetime

import pytest

from fraudmart import schema
from fraudmart.plans import control, maintenance
from fraudmart.plans.queries import init_warehouse
from fraudmart.quality import post_load
from fraudmart.quality.queries import warehouse_catalog
from fraudmart.schema import (
    BLACKLIST,
    LOAD_STATUS,
    WATERMARKS,
    QUARANTINE,
    TRANSACTIONS,
)
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.scratch import SHARED_FOLDER_SETTING, materialize
from fraudmart.storage.warehouse import Draft, Warehouse
from tests.support.files import read_directory_files
from tests.support.tables import (
    to_multiset,
    create_df,
    read_dataset_table,
    make_transaction,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "склад 1"))


def create_blacklist_df(spark, *passports):
    rows = [
        {"passport_num": passport, "entry_dt": date(2024, 1, 1)}
        for passport in passports
    ]
    return create_df(spark, BLACKLIST, rows)


def read_passports(source, table=BLACKLIST):
    return sorted(row.passport_num for row in source.read(table).collect())


def test_changes_are_published_atomically(spark, warehouse):
    with warehouse.change() as draft:
        draft.append(BLACKLIST, create_blacklist_df(spark, "a"))
    with pytest.raises(KeyboardInterrupt), warehouse.change() as draft:
        draft.append(BLACKLIST, create_blacklist_df(spark, "b"))
        assert (read_passports(draft), read_passports(warehouse)) == (["a", "b"], ["a"])
        raise KeyboardInterrupt
    with warehouse.change() as draft:
        draft.replace(
            BLACKLIST, draft.read(BLACKLIST).union(create_blacklist_df(spark, "c"))
        )
    assert read_passports(warehouse) == ["a", "c"]
    assert read_passports(warehouse.snapshot(version=1)) == ["a"]


def test_concurrent_write_conflict_fails_later_publish(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.append(BLACKLIST, create_blacklist_df(spark, "slow"))
    with warehouse.change() as draft:
        draft.append(BLACKLIST, create_blacklist_df(spark, "fast"))
    with pytest.raises(FileExistsError):
        warehouse.publish(stale_draft)
    assert read_passports(warehouse) == ["fast"]


def test_rows_with_reject_reason_are_quarantined(spark, warehouse):
    df = create_blacklist_df(spark, "a", "b").selectExpr(
        "*", "nullif(passport_num, 'a') AS reason"
    )
    with warehouse.change() as draft:
        draft.replace(BLACKLIST, df, QUARANTINE[BLACKLIST])
        assert read_passports(draft) == ["a"]
        draft.replace(BLACKLIST, df.filter("false"), QUARANTINE[BLACKLIST])
    assert (
        read_passports(warehouse),
        read_passports(warehouse, QUARANTINE[BLACKLIST]),
    ) == ([], ["b"])


def test_initialize_adds_only_missing_tables_and_watermarks(warehouse):
    watermark = datetime(2024, 3, 31, 2, 30)
    with warehouse.change() as draft:
        control.set_watermarks(draft, {"cards": watermark}, watermark)
    maintenance.initialize(warehouse)
    initial_snapshot = warehouse.snapshot()
    maintenance.initialize(warehouse)

    assert warehouse.snapshot() == initial_snapshot
    assert all(map(initial_snapshot.exists, schema.WAREHOUSE_TABLES))
    watermarks = dict(
        initial_snapshot.read(WATERMARKS)
        .select("source_table", "last_update_dt")
        .collect()
    )
    assert watermarks == {
        "cards": watermark,
        "accounts": control.INITIAL_WATERMARK,
        "clients": control.INITIAL_WATERMARK,
    }


def test_table_definitions_round_trip_through_storage(spark, warehouse):
    maintenance.initialize(warehouse)
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert all(snapshot.table(table.name) == table for table in schema.WAREHOUSE_TABLES)


@pytest.mark.parametrize("query", [init_warehouse, warehouse_catalog])
def test_missing_table_raises(spark, awkward, monkeypatch, query):
    monkeypatch.setattr(Draft, "create", lambda draft, table: None)
    with pytest.raises(LookupError, match="has no table"):
        query(spark, awkward)


def test_catalog_describes_populated_and_empty_tables(spark, awkward):
    catalog = {row[:2]: row[2:] for row in warehouse_catalog(spark, awkward).collect()}
    assert len(catalog) == 46
    for table in maintenance.STORED_TABLES:
        for column in table.columns:
            values = [row[column] for row in read_dataset_table(awkward, table)]
            assert catalog[table.name, column][4:] == (
                values.count(None),
                len(set(values) - {None}),
            )
    assert catalog["dwh_dim_accounts", "client"][:4] == (
        "string",
        False,
        False,
        "dwh_dim_clients",
    )
    assert catalog["dwh_fact_transactions", "amt"][:4] == (
        "decimal(18,2)",
        False,
        False,
        None,
    )
    assert catalog["rep_fraud", "passport"] == ("string", True, True, None, 0, 0)
    assert catalog["rep_fraud", "phone"] == ("string", False, False, None, 0, 0)
    assert catalog["meta_source_load", "processed_dt"] == (
        "timestamp_ntz",
        False,
        True,
        None,
        0,
        1,
    )


def test_load_status_is_upserted_per_day(warehouse):
    first_load_time = datetime(2024, 2, 1)
    second_load_time = datetime(2024, 2, 2)
    with warehouse.change() as draft:
        control.set_statuses(
            draft, {"30012024": "FAILED", "31012024": "FAILED"}, first_load_time
        )
        control.set_statuses(draft, {"31012024": control.SUCCESS}, second_load_time)
    expected = [
        ("30012024", first_load_time, "FAILED"),
        ("31012024", second_load_time, "SUCCESS"),
    ]
    assert to_multiset(warehouse.read(LOAD_STATUS)) == to_multiset(expected)
    assert to_multiset(control.loaded_tokens(warehouse.snapshot())) == to_multiset(
        [("31012024",)]
    )


def test_reset_preserves_owner_dimensions_watermarks_and_adopted_files(
    spark, warehouse, awkward
):
    original_files = read_directory_files(awkward)
    maintenance.adopt(
        warehouse, Dataset(spark, awkward), loaded_through=date(2024, 3, 28)
    )
    before = warehouse.snapshot()
    assert set(maintenance.reset(warehouse)) == {
        TRANSACTIONS,
        schema.TERMINALS,
        LOAD_STATUS,
    }
    after = warehouse.snapshot()
    maintenance.reset(warehouse)

    assert warehouse.snapshot() == after
    assert after.read(TRANSACTIONS).isEmpty() and after.read(LOAD_STATUS).isEmpty()
    assert after.read(TRANSACTIONS).dtypes == before.read(TRANSACTIONS).dtypes
    for table in (schema.CLIENTS, schema.ACCOUNTS, schema.CARDS, WATERMARKS):
        assert to_multiset(after.read(table)) == to_multiset(before.read(table))
    assert read_directory_files(awkward) == original_files


def test_adopt_rejects_missing_source_and_non_empty_target(
    spark, warehouse, awkward, tmp_path
):
    with pytest.raises(FileNotFoundError):
        maintenance.adopt(warehouse, Dataset(spark, str(tmp_path)))
    maintenance.adopt(warehouse, Dataset(spark, awkward))
    with pytest.raises(ValueError, match="already has rows"):
        maintenance.adopt(warehouse, Dataset(spark, awkward))


def test_partitioned_table_can_be_adopted_and_appended_to(spark, warehouse, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    create_blacklist_df(spark, "a", "b").write.partitionBy("passport_num").parquet(
        dataset.path(BLACKLIST)
    )
    maintenance.adopt(warehouse, dataset, [BLACKLIST])
    with warehouse.change() as draft:
        draft.append(BLACKLIST, create_blacklist_df(spark, "c"))
    assert to_multiset(warehouse.read(BLACKLIST)) == to_multiset(
        create_blacklist_df(spark, "a", "b", "c")
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for passport in "abc":
        with warehouse.change() as draft:
            draft.append(BLACKLIST, create_blacklist_df(spark, passport))
    maintenance.compact(warehouse, BLACKLIST)
    assert read_passports(warehouse) == ["a", "b", "c"]
    assert len(warehouse.read(BLACKLIST).inputFiles()) == 1


def test_stale_folders_exclude_current_bookmarked_and_in_progress_data(
    spark, warehouse
):
    def overwrite_blacklist(draft, passport):
        df = create_blacklist_df(spark, passport).selectExpr("*", "NULL AS reason")
        draft.replace(BLACKLIST, df, QUARANTINE[BLACKLIST])

    overwrite_blacklist(warehouse.draft(), "failed")
    with warehouse.change() as draft:
        overwrite_blacklist(draft, "bookmarked")
        draft.bookmark("reader", [BLACKLIST])
        overwrite_blacklist(draft, "replaced")
        overwrite_blacklist(draft, "current")
    overwrite_blacklist(warehouse.draft(), "still running")
    stale_passports = [
        spark.read.parquet(folder).first().passport_num
        for folder in warehouse.stale_folders()
    ]
    assert sorted(stale_passports) == ["failed", "replaced"]


def test_reading_table_with_missing_column_raises(spark, tmp_path):
    df = create_blacklist_df(spark, "a")
    dataset = Dataset(spark, str(tmp_path))
    df.write.partitionBy("entry_dt").parquet(dataset.path(BLACKLIST))
    df.write.parquet(dataset.path(schema.FEED_BLACKLIST))
    assert read_passports(dataset) == ["a"]
    with pytest.raises(ValueError, match=r"lacks the columns \['passport'\]"):
        dataset.read(schema.FEED_BLACKLIST)


def test_duplicate_check_counts_keys_not_rows(spark, warehouse):
    with warehouse.change() as draft:
        draft.append(BLACKLIST, create_blacklist_df(spark, "a", "a", "b", "b", "c"))
        draft.append(
            TRANSACTIONS, create_df(spark, TRANSACTIONS, [make_transaction(1, 0)] * 3)
        )
    counts = dict(post_load.duplicate_counts(warehouse).select("item", "cnt").collect())
    assert counts == {
        "dup_trans_id": 1,
        "dup_passport_blacklist": 2,
        "dup_rep_fraud": 0,
    }


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
