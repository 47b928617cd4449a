from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudmart.functions import parsing
from fraudmart.functions.text import WHITE_SPACE, stripped
from fraudmart.operators.rows import create_literal_df

CASES = {
    stripped: {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        WHITE_SPACE: None,
        "": None,
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        # In UTF-8, these letters end in the same bytes as NBSP (U+00A0) and NEL (U+0085).
        "Р": "Р",
        "х": "х",
    },
    parsing.parse_amount: {
        "1046,40": Decimal("1046.40"),
        "+7": Decimal("7.00"),
        "1,005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0,00" + "4" * 3000: Decimal("0.00"),
        "0" * 3000 + "1": Decimal("1.00"),
        "9999999999999999,994": Decimal("9999999999999999.99"),
        "9999999999999999,995": None,
        "9" * 3000: None,
        **dict.fromkeys(
            ["1e3", "1 000", "1.000,00", "5,", ",5", "1\n", "٣", "NaN", ""]
        ),
    },
    parsing.parse_timestamp: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "2023-02-29 00:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 23:59:60": None,
        "0000-01-01 00:00:00": None,
        "2024-03-01 10:00:00.5": None,
        "2024-03-01 10:00:00\n": None,
        "2024-3-1 10:00:00": None,
        "2024-03-01": None,
    },
    parsing.parse_day_token: {
        "29022024": date(2024, 2, 29),
        **dict.fromkeys(["31022024", "01132024", "01010000", "0102202", "010220245"]),
    },
    parsing.parse_day_serial: {
        "45292": date(2024, 1, 1),
        "45292.99": date(2024, 1, 1),
        "0": date(1899, 12, 30),
        **dict.fromkeys(["4510123456", "3000000", "NaN", "x"]),
    },
}


def apply_parser(spark, parse, inputs):
    df = create_literal_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", parse(F.col("text"))).collect())


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_returns_expected_values(spark, parse):
    expected = CASES[parse] | {None: None}
    assert apply_parser(spark, parse, expected) == expected


def test_parse_timestamp_with_custom_format(spark):
    expected = {"31.03.2024 02:30": datetime(2024, 3, 31, 2, 30), "clock not set": None}
    actual = apply_parser(
        spark, lambda col: parsing.parse_timestamp(col, "dd.MM.yyyy HH:mm"), expected
    )
    assert actual == expected
