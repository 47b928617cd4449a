"""Schema definitions for all input and warehouse tables: types, keys, widths and foreign keys.

Parquet enforces none of these constraints, so loads and quality checks read them from here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"
AUDIT_COLUMNS = ("create_dt", "update_dt")


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in code points; ``parent`` is the foreign key's target."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``lineage`` columns hold source metadata rather than business data."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    lineage: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.lineage

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    @property
    def attributes(self) -> list[str]:
        """The column names, excluding the primary key and audit timestamps."""
        return [name for name in self.columns if name not in self.key + AUDIT_COLUMNS]

    @property
    def required(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def parents(self) -> dict[str, Table]:
        return {field.name: field.parent for field in self.fields if field.parent}

    def definition(self) -> dict[str, Any]:
        """Serialize the table definition to a dict, referencing parent tables by name."""

        def serialize_fields(fields: tuple[Field, ...]) -> list[dict[str, Any]]:
            return [vars(f) | {"parent": f.parent and f.parent.name} for f in fields]

        sections = {
            "fields": serialize_fields(self.fields),
            "lineage": serialize_fields(self.lineage),
        }
        return {"key": list(self.key), **sections}

    @classmethod
    def from_definitions(cls, name: str, definitions: Mapping[str, Any]) -> Table:
        """Deserialize the named table. An undefined table or parent becomes a name-only stub."""
        if name not in definitions:
            return cls(name, ())

        def deserialize_field(field: dict[str, Any]) -> Field:
            parent = field["parent"] and cls.from_definitions(
                field["parent"], definitions
            )
            return Field(**field | {"parent": parent})

        definition = definitions[name]
        fields, lineage = (
            tuple(map(deserialize_field, definition[section]))
            for section in ("fields", "lineage")
        )
        return cls(name, fields, tuple(definition["key"]), lineage)


FILE_DT = Field("file_dt", "date")
REASON = Field("reason")
_ROW_ID = Field("row_id", "bigint")
_LOAD_DT = Field("load_dt", TIMESTAMP_TYPE)
_AUDIT_FIELDS = (
    Field("create_dt", TIMESTAMP_TYPE, required=True),
    Field("update_dt", TIMESTAMP_TYPE),
)
_CHANGE_DATE_FIELDS = (Field("create_dt", "date"), Field("update_dt", "date"))
_FILE_FIELDS = (Field("folder"), Field("file_name"))

# Dimensions hold one current row per key (SCD Type 1).

_CLIENT_FIELDS = (
    Field("client_id", width=16),
    Field("last_name", width=64),
    Field("first_name", width=64),
    Field("patronymic", width=64),
    Field("date_of_birth", "date"),
    Field("passport_num", width=32),
    Field("passport_valid_to", "date"),
    Field("phone", width=32),
)
CLIENTS = Table("dwh_dim_clients", _CLIENT_FIELDS + _AUDIT_FIELDS, key=("client_id",))

_ACCOUNT_FIELDS = (
    Field("account_num", width=32),
    Field("valid_to", "date"),
    Field("client", width=16, parent=CLIENTS),
)
ACCOUNTS = Table(
    "dwh_dim_accounts", _ACCOUNT_FIELDS + _AUDIT_FIELDS, key=("account_num",)
)

_CARD_FIELDS = (
    Field("card_num", width=32),
    Field("account_num", width=32, parent=ACCOUNTS),
)
CARDS = Table("dwh_dim_cards", _CARD_FIELDS + _AUDIT_FIELDS, key=("card_num",))

_TERMINAL_FIELDS = (
    Field("terminal_id", width=32),
    Field("terminal_type", width=32),
    Field("terminal_city", width=64),
    Field("terminal_address", width=256),
)
TERMINALS = Table(
    "dwh_dim_terminals", _TERMINAL_FIELDS + _AUDIT_FIELDS, key=("terminal_id",)
)

TERMINAL_HISTORY = Table(
    "dwh_hist_terminals",
    (
        _TERMINAL_FIELDS[0],
        Field("valid_from", "date"),
        Field("valid_until", "date"),
        Field("version_no", "int", required=True),
        *_TERMINAL_FIELDS[1:],
    ),
    key=("terminal_id", "valid_from"),
)

# Fact tables and the report are append-only: the first row for a key is never overwritten.

TRANSACTIONS = Table(
    "dwh_fact_transactions",
    (
        Field("trans_id", width=32),
        Field("trans_date", TIMESTAMP_TYPE),
        Field("card_num", width=32, parent=CARDS),
        Field("oper_type", width=32),
        Field("amt", MONEY_TYPE),
        Field("oper_result", width=32),
        Field("terminal", width=32, parent=TERMINALS),
    ),
    key=("trans_id",),
    lineage=(FILE_DT,),
)
BLACKLIST = Table(
    "dwh_fact_passport_blacklist",
    (Field("passport_num", width=32), Field("entry_dt", "date")),
    key=("passport_num", "entry_dt"),
    lineage=(FILE_DT,),
)
REPORT = Table(
    "rep_fraud",
    (
        Field("event_dt", TIMESTAMP_TYPE),
        Field("passport", width=32),
        Field("fio", width=255, required=True),
        Field("phone", width=32),
        Field("event_type", width=255),
        Field("report_dt", TIMESTAMP_TYPE, required=True),
    ),
    key=("event_dt", "passport", "event_type"),
)

# Control tables: source watermarks, daily load status and per-load audit counts.

WATERMARKS = Table(
    "meta_source_load",
    (
        Field("source_table", width=64),
        Field("last_update_dt", TIMESTAMP_TYPE, required=True),
        Field("processed_dt", TIMESTAMP_TYPE, required=True),
    ),
    key=("source_table",),
)
LOAD_STATUS = Table(
    "meta_file_load",
    (
        Field("file_token", width=8),
        Field("processed_dt", TIMESTAMP_TYPE, required=True),
        Field("status", width=16, required=True),
    ),
    key=("file_token",),
)
LOAD_AUDIT = Table(
    "meta_load_audit",
    (
        FILE_DT,
        Field("table_name"),
        Field("loaded_at", TIMESTAMP_TYPE, required=True),
        *(
            Field(name, "bigint", required=True)
            for name in ("inserted", "updated", "rows_after")
        ),
    ),
    key=("file_dt", "table_name"),
)

# Staging tables hold the typed rows of the latest load.

STG_TRANSACTIONS = Table(
    "stg_transactions", TRANSACTIONS.fields, lineage=(_ROW_ID, FILE_DT, *_FILE_FIELDS)
)
STG_TERMINALS = Table("stg_terminals", _TERMINAL_FIELDS, lineage=(FILE_DT,))
STG_BLACKLIST = Table("stg_passport_blacklist", BLACKLIST.fields, lineage=(FILE_DT,))
STG_CLIENTS = Table("stg_clients", _CLIENT_FIELDS + _CHANGE_DATE_FIELDS)
STG_ACCOUNTS = Table("stg_accounts", _ACCOUNT_FIELDS + _CHANGE_DATE_FIELDS)
STG_CARDS = Table("stg_cards", _CARD_FIELDS + _CHANGE_DATE_FIELDS)

DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS, TERMINALS)
STAGING = (
    STG_TRANSACTIONS,
    STG_TERMINALS,
    STG_BLACKLIST,
    STG_CLIENTS,
    STG_ACCOUNTS,
    STG_CARDS,
)
WAREHOUSE_TABLES = (
    *DIMENSIONS,
    TRANSACTIONS,
    BLACKLIST,
    REPORT,
    WATERMARKS,
    LOAD_STATUS,
    *STAGING,
)

# Per-dimension change logs: the after-image of every row that a merge inserted or updated.
CHANGE_LOGS = {
    table: Table(f"changes_{table.name}", (*table.fields, Field("is_new", "boolean")))
    for table in DIMENSIONS
}

# Quarantine tables hold each target table's rejected rows and the rejection reason.


def _define_quarantine_table(table: Table, *fields: Field) -> Table:
    return Table(f"quarantine_{table.name}", (*fields, REASON), lineage=table.lineage)


QUARANTINE = {
    CLIENTS: _define_quarantine_table(CLIENTS, *_CLIENT_FIELDS, _LOAD_DT),
    ACCOUNTS: _define_quarantine_table(ACCOUNTS, *_ACCOUNT_FIELDS, _LOAD_DT),
    CARDS: _define_quarantine_table(CARDS, *_CARD_FIELDS, _LOAD_DT),
    TERMINALS: _define_quarantine_table(TERMINALS, *_TERMINAL_FIELDS, _LOAD_DT),
    STG_TRANSACTIONS: _define_quarantine_table(
        STG_TRANSACTIONS, *TRANSACTIONS.fields, Field("bad_amount")
    ),
    TRANSACTIONS: _define_quarantine_table(TRANSACTIONS, *TRANSACTIONS.fields),
    BLACKLIST: _define_quarantine_table(BLACKLIST, *BLACKLIST.fields),
    REPORT: _define_quarantine_table(REPORT, Field("trans_id"), *REPORT.fields),
}
REJECTED_FILES = Table("quarantine_files", (*_FILE_FIELDS, REASON))

# Operational source tables. Column widths are the warehouse's limits.

SRC_CLIENTS = Table(
    "src_clients", _CLIENT_FIELDS + _CHANGE_DATE_FIELDS, key=("client_id",)
)
SRC_ACCOUNTS = Table(
    "src_accounts",
    (
        replace(_ACCOUNT_FIELDS[0], name="account"),
        *_ACCOUNT_FIELDS[1:],
        *_CHANGE_DATE_FIELDS,
    ),
    key=("account",),
)
SRC_CARDS = Table(
    "src_cards",
    (_CARD_FIELDS[0], replace(_CARD_FIELDS[1], name="account"), *_CHANGE_DATE_FIELDS),
    key=("card_num",),
)

# Delivery tables hold the raw rows of the daily files, or the files themselves.

FEED_TRANSACTIONS = Table(
    "feed_transactions",
    (
        Field("transaction_id", width=32),
        Field("transaction_date"),
        Field("amount"),
        Field("card_num", width=32),
        Field("oper_type", width=32),
        Field("oper_result", width=32),
        Field("terminal", width=32),
    ),
    key=("transaction_id",),
    lineage=(_ROW_ID, FILE_DT),
)
FEED_TERMINALS = Table(
    "feed_terminals",
    _TERMINAL_FIELDS,
    key=("file_dt", "terminal_id"),
    lineage=(_ROW_ID, FILE_DT),
)
FEED_BLACKLIST = Table(
    "feed_blacklist",
    (Field("passport", width=32), Field("entry_dt", "date")),
    key=("file_dt", "passport", "entry_dt"),
    lineage=(_ROW_ID, FILE_DT),
)
MANIFEST = Table(
    "file_manifest",
    (
        Field("file_id", "bigint"),
        Field("folder"),
        Field("kind"),
        Field("file_token", width=8),
        FILE_DT,
        Field("size_bytes", "bigint"),
    ),
    key=("file_id",),
)
RAW_FILES = Table(
    "raw_files",
    (
        Field("file_id", "bigint"),
        *_FILE_FIELDS,
        Field("modified_at", TIMESTAMP_TYPE),
        Field("content", "binary"),
    ),
    key=("file_id",),
)
