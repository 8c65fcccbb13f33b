"""Tests for string parsing and wall-clock timestamp arithmetic. The malformed values are synthetic."""

import contextlib
import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, expr, lit

from barloom.functions import clock, text
from barloom.functions.markets import target_of
from tests.support import assert_rows_equal

UNICODE_WHITESPACE = "\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}\t\r\n "
MALFORMED_CASES = dict.fromkeys(
    [
        None,
        "",
        UNICODE_WHITESPACE,
        "1,200",
        "1e3",
        "N/A",
        "１２０",
        "-",
        "1 2",
        "1" * 19,
        "1.",
        ".5",
        "NaN",
    ]
)

CASES = {
    text.trimmed: {
        None: None,
        UNICODE_WHITESPACE: "",
        f"{UNICODE_WHITESPACE}가 나{UNICODE_WHITESPACE}": "가 나",
    },
    text.text: {None: "", " a ": "a"},
    text.nonblank: {None: None, UNICODE_WHITESPACE: None, " 007 ": "007"},
    text.integer: {
        **MALFORMED_CASES,
        "+-5": None,
        "1.5": None,
        f"{UNICODE_WHITESPACE}-15{UNICODE_WHITESPACE}": -15,
        "+007": 7,
        "9" * 18: 10**18 - 1,
    },
    text.number: {**MALFORMED_CASES, "-1.50": -1.5, " +3 ": 3.0},
    text.magnitude: {**MALFORMED_CASES, "-1500": 1500, "0": 0},
    text.nonzero_magnitude: {**MALFORMED_CASES, "-0100": 100, "00": None, "+0": None},
    text.unsigned_integer: {
        **MALFORMED_CASES,
        "+-5": 5,
        "--5": 5,
        "-+5": None,
        "1.5": None,
    },
    text.unsigned_number: {**MALFORMED_CASES, "++-0.25": 0.25},
    text.real_date: {
        "20200229": datetime.date(2020, 2, 29),
        "00010101": datetime.date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "20210229",
                "00000101",
                "20211301",
                " 20200229",
                "20200229\n",
                "2020229",
            ]
        ),
    },
    text.is_real_time: {
        "20210310235959": True,
        **dict.fromkeys(
            [None, "20210310", "20210310240000", "20210310090060", "20210230090000"],
            False,
        ),
    },
    target_of: {
        "0": "kospi",
        "3": "elw",
        "8": "etf",
        "10": "kosdaq",
        "30": "kotc",
        "50": "konex",
        "99": "info",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_raw_strings(spark, function):
    raw_df = spark.createDataFrame([(raw,) for raw in CASES[function]], "raw string")
    assert dict(raw_df.select("raw", function("raw")).collect()) == CASES[function]


def test_timestamp_arithmetic_ignores_dst_gap_in_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamp = expr("TIMESTAMP_NTZ '2021-03-14 02:34:59.5'")
    start = clock.interval_start(clock.interval_number(timestamp, 300), 300)
    result_df = session.range(1).select(
        clock.format_timestamp(start),
        clock.format_date(timestamp),
        clock.seconds_between(start, timestamp),
        clock.sequence_key(timestamp, lit(-7)) - clock.sequence_key(start, lit(0)),
    )
    assert tuple(result_df.first()) == (
        "20210314023000",
        "20210314",
        299,
        299_500_000 * 2**64 - 7,
    )


def test_date_parsing_matches_python_datetime(spark):
    years = [*range(0, 30), *range(1895, 2105), *range(100, 10_000, 100), 9999]
    date_strings = [
        f"{year:04d}{month:02d}{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    parsed_df = spark.createDataFrame(pa.table({"raw": date_strings})).select(
        "raw", text.real_date("raw").alias("day")
    )
    expected = {}
    for raw in date_strings:
        with contextlib.suppress(ValueError):
            expected[raw] = datetime.date.fromisoformat(raw)
    assert {
        row["raw"]: row["day"] for row in parsed_df.dropna().toArrow().to_pylist()
    } == expected


def test_numeric_parsing_accepts_all_whitespace_and_rejects_other_padding(spark):
    pad_chars = [
        chr(code_point) for code_point in range(0x3002) if not chr(code_point).isdigit()
    ]
    raw_df = spark.createDataFrame(pa.table({"pad": pad_chars})).withColumn(
        "raw", concat("pad", lit("-7"), "pad")
    )
    parsed_df = raw_df.select(
        "pad", text.integer("raw").alias("whole"), text.number("raw").alias("real")
    )
    assert_rows_equal(
        parsed_df.dropna(thresh=2), [(char, -7, -7.0) for char in text.WHITE_SPACE]
    )
