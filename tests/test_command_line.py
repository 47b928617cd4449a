"""End-to-end CLI tests of the warehouse lifecycle, using files on disk."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from fraudmart import schema
from fraudmart.catalog import QUERIES
from fraudmart.cli import main
from fraudmart.plain_sql import get_query_sql
from fraudmart.plans import control, landed, maintenance
from fraudmart.plans.daily import DailyLoad
from fraudmart.sources.deliveries import FileDeliverySource
from fraudmart.sources.landing import LandingArea
from fraudmart.sources.manifest import KINDS
from fraudmart.storage.warehouse import Warehouse
from tests.support.files import (
    HEADER,
    build_feed_dataset,
    write_raw_files,
    read_directory_files,
    make_raw_file,
    build_workbook,
)
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    read_dataset_table,
    write_dataset,
)

LOADED_FILES_PATTERN = re.compile(
    r".*/(transactions_{0}\.txt|(terminals|passport_blacklist)_{0}\.xlsx)".format(
        "(30012024|31012024|02022024)"
    )
)


def test_initial_load_replay_and_idempotent_rerun(spark, data_root, tmp_path, capsys):
    sources_dir = f"{data_root}/sf0.001"
    landing_dir = write_raw_files(
        tmp_path / "landing", read_dataset_table(sources_dir, schema.RAW_FILES)
    )
    archive_dir = tmp_path / "archive"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    reference_dir = build_feed_dataset(
        sources_dir, tmp_path / "feeds", from_nothing=True
    )
    path_args = [
        f"--warehouse={warehouse.root}",
        f"--landing={landing_dir}",
        f"--archive={archive_dir}",
    ]
    landing_files = read_directory_files(landing_dir)
    archived_files = {
        f"{name}.backup": landing_files.pop(name)
        for name in list(landing_files)
        if LOADED_FILES_PATTERN.fullmatch(name)
    }

    assert main(["status", *path_args[:2]]) == 0
    assert re.search(r"01022024 +\|2 +\|incomplete", capsys.readouterr().out)
    for command in ("load", "replay"):
        assert main([command, *path_args, f"--sources={sources_dir}"]) == 0
        assert "Loaded: 2024-01-30, 2024-01-31, 2024-02-02" in capsys.readouterr().out
        for table, query_name in (
            (schema.REPORT, "backfill"),
            (schema.TRANSACTIONS, "backfill_restart"),
        ):
            assert_matches_sql(
                warehouse.read(table), reference_dir, get_query_sql(QUERIES[query_name])
            )
        assert (
            read_directory_files(landing_dir),
            read_directory_files(archive_dir),
        ) == (landing_files, archived_files)

    loaded_snapshot = warehouse.snapshot()
    assert main(["load", *path_args, f"--sources={sources_dir}"]) == 0
    assert main(["qa", path_args[0]]) == 0
    assert re.search(
        r"Loaded: nothing(?s:.*)file_loads +\|31012024", capsys.readouterr().out
    )
    assert warehouse.snapshot() == loaded_snapshot


def make_files_with_empty_blacklist(date_token):
    terminals_workbook = build_workbook(
        [schema.FEED_TERMINALS.columns, [date_token, "POS", "Тверь", None]]
    )
    contents = zip(KINDS, (HEADER, terminals_workbook, ""))
    return [
        make_raw_file("", kind.file_name(date_token), content)
        for kind, content in contents
    ]


def test_rerun_archives_files_after_post_load_crash(spark, tmp_path, monkeypatch):
    raw_files = make_files_with_empty_blacklist(
        "01022024"
    ) + make_files_with_empty_blacklist("02022024")
    landing_dir = write_raw_files(tmp_path / "landing", raw_files)
    archive_dir = str(tmp_path / "archive")
    warehouse = Warehouse.temporary(spark)

    def run_load():
        return landed.load_landed_days(
            warehouse, landing_dir, archive_dir, None, rules=None
        )

    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(FileDeliverySource, "acknowledge", None)
        run_load()
    assert warehouse.read(schema.TERMINALS).count() == 1 and not read_directory_files(
        archive_dir
    )

    assert run_load() == [date(2024, 2, 2)]
    assert (
        len(read_directory_files(landing_dir)),
        len(read_directory_files(archive_dir)),
    ) == (0, 6)
    expected_rejected = [
        ("", f"passport_blacklist_0{day}022024.xlsx", "empty") for day in (1, 2)
    ]
    assert to_multiset(warehouse.read(schema.REJECTED_FILES)) == to_multiset(
        expected_rejected
    )

    # A corrected file for a completed day is neither loaded nor archived, and restore preserves it.
    write_raw_files(
        landing_dir, [make_raw_file("", "transactions_01022024.txt", "corrected")]
    )
    assert run_load() == []
    assert (
        main(["restore", f"--archive={archive_dir}", f"--landing={landing_dir}"]) == 0
    )
    restored_files = read_directory_files(landing_dir)
    assert restored_files["transactions_01022024.txt"] == HEADER.encode()
    assert b"corrected" in restored_files.values() and not read_directory_files(
        archive_dir
    )


def test_delivery_fails_when_listed_file_is_missing(spark, tmp_path):
    write_raw_files(tmp_path, make_files_with_empty_blacklist("01022024"))
    delivery_source = FileDeliverySource(LandingArea(spark, str(tmp_path)), "unused")
    (tmp_path / "terminals_01022024.xlsx").rename(tmp_path / "withdrawn.xlsx")
    with pytest.raises(
        PythonException, match="FileNotFoundError.*terminals_01022024.xlsx"
    ):
        delivery_source.delivery(date(2024, 2, 1))


def test_incomplete_delivery_files_are_not_opened(spark, tmp_path):
    incomplete_files = make_files_with_empty_blacklist("02022024")[:2]
    landing_dir = write_raw_files(
        tmp_path / "landing",
        make_files_with_empty_blacklist("01022024") + incomplete_files,
    )
    delivery_source = FileDeliverySource(
        LandingArea(spark, landing_dir), str(tmp_path / "archive")
    )
    # Rename the files after they are listed so that any attempt to open them fails.
    for file in (tmp_path / "landing").glob("*_02022024.*"):
        file.rename(file.with_stem("set aside"))
    job = DailyLoad(Warehouse.temporary(spark), delivery_source, rules=None)
    assert job.backfill() == [date(2024, 2, 1)]


def test_load_supports_hidden_directories_custom_formats_and_system_clock(
    spark, tmp_path
):
    lines = [HEADER, "1;01.02.2024 10:00;5;C1;PAYMENT;SUCCESS;T1", HEADER]
    contents = (
        "\n".join(lines),
        build_workbook([schema.FEED_TERMINALS.columns, ["T1"]]),
        build_workbook([["passport", "date"], ["P1", "31/01/2024"]]),
    )
    raw_files = [
        make_raw_file("_branch/.in", k.file_name("01022024"), c)
        for k, c in zip(KINDS, contents)
    ]
    paths = {
        "landing": write_raw_files(tmp_path / "landing", raw_files),
        "archive": tmp_path / "archive",
        "warehouse": tmp_path / "warehouse",
        "sources": write_dataset(
            tmp_path / "sources", {schema.SRC_CARDS: [{"card_num": "C1"}]}
        ),
    }
    options = [
        "--time-format=dd.MM.yyyy HH:mm",
        "--date-format=dd/MM/yyyy",
        "--real-time",
    ]
    started_at = datetime.now()
    assert (
        main(["load", *(f"--{name}={path}" for name, path in paths.items()), *options])
        == 0
    )

    snapshot = Warehouse(spark, str(paths["warehouse"])).snapshot()
    assert snapshot.read(schema.TRANSACTIONS).first().trans_date == datetime(
        2024, 2, 1, 10
    )
    assert snapshot.read(schema.BLACKLIST).first().entry_dt == date(2024, 1, 31)
    assert (
        snapshot.read(schema.QUARANTINE[schema.STG_TRANSACTIONS]).first().bad_amount
        == "amount"
    )
    assert (
        started_at
        < snapshot.read(schema.LOAD_STATUS).first().processed_dt
        < datetime.now()
    )
    assert (
        len(read_directory_files(paths["landing"])),
        len(read_directory_files(paths["archive"])),
    ) == (0, 3)


def test_qa_output_is_not_truncated_for_large_load_status_table(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    maintenance.initialize(warehouse)
    with warehouse.change() as draft:
        statuses = {f"{number:08d}": control.SUCCESS for number in range(1_100)}
        control.set_statuses(draft, statuses, datetime(2024, 1, 1))
    assert main(["qa", f"--warehouse={warehouse.root}"]) == 0
    output = capsys.readouterr().out
    sections = (
        "duplicates",
        "file_loads",
        "latest_report_dt",
        "row_counts",
        "source_marks",
    )
    assert [output.count(f"|{name}") for name in sections] == [3, 1_100, 1, 7, 3]
    assert main(["qa", f"--warehouse={warehouse.root}", f"--output={tmp_path}/qa"]) == 0
    assert spark.read.parquet(f"{tmp_path}/qa/checks").count() == 1_114


def test_strict_mode_failure_returns_nonzero_exit_code(
    spark, awkward, tmp_path, capsys
):
    path_args = [f"--warehouse={tmp_path}", f"--data={awkward}"]
    assert main(["adopt", *path_args, "--loaded-through=2024-03-28"]) == 0
    assert main(["load-feeds", *path_args, "--strict", "--day=2024-03-31"]) == 1
    assert "2024-03-31 has invalid rows" in capsys.readouterr().out


def test_inspection_and_maintenance_commands(spark, awkward, tmp_path, capsys):
    def run_cli(*command):
        assert main([*command, f"--warehouse={tmp_path}"]) == 0
        return capsys.readouterr().out

    run_cli("adopt", f"--data={awkward}")
    run_cli("compact", "meta_source_load")
    assert "/meta_source_load/" in run_cli("stale")
    assert "|24 " in run_cli("sql", "SELECT count(*) FROM DWH_DIM_CARDS")
    assert re.search(r"dwh_dim_cards +\|unique_key +\|0 ", run_cli("audit"))
    run_cli("stream", "terminals", f"--data={awkward}")
    assert "|T13 " in run_cli("sql", "SELECT terminal_id FROM dwh_dim_terminals")
    run_cli("summarize-ids")
    assert re.search(
        r"dwh_dim_cards +\|card_num +\|string .*\|24 ", run_cli("describe")
    )
    assert "Exported 24" in run_cli("export-owners")
    assert "Found 0 stale" in run_cli("audit-report")
    assert "Recovered 0" in run_cli("retry")
    assert "dwh_fact_transactions" in run_cli("reset")
    with pytest.raises(LookupError, match="all three feeds"):
        run_cli("load-feeds", f"--data={awkward}", "--day=2024-03-30")


def test_missing_paths_raise_file_not_found(spark, awkward, tmp_path):
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("warehouse", "landing", "archive")
    ]
    with pytest.raises(FileNotFoundError, match="no landing area"):
        main(["load", *path_args, f"--sources={awkward}"])
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["qa", path_args[0]])


def test_query_command_writes_result_to_parquet(spark, awkward, tmp_path):
    assert (
        main(
            ["query", "late_arrivals", f"--data={awkward}", f"--output={tmp_path}/out"]
        )
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(output_df) == to_multiset(
        QUERIES["late_arrivals"](spark, awkward)
    )
