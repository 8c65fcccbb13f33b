"""Tests for warrant reports and valuation. The malformed values are synthetic."""

import datetime
import itertools
import math
from statistics import NormalDist

import pytest

from barloom.operators.warrant_screens import get_latest_quotes, rank_by_change
from barloom.operators.warrant_values import CALL, PUT
from barloom.plans import warrants
from barloom.sources.quarantine import read_quarantine
from barloom.sources.reports import get_latest_report_path
from barloom.sources.schemas import RANKING_FIELDS
from tests.rows import make_warrant
from tests.support import assert_rows_equal, make_timestamp, read_report_lines

POLL_PARTITION = "poll=20210310140000"
SPOTS = [
    {
        "symbol": "KOSPI200",
        "series_date": datetime.date(2021, 3, day),
        "close_price": close,
    }
    for day, close in [(5, 1.0), (8, 400.0), (8, 400.0), (9, float("nan")), (10, 999.0)]
]


def option_value(
    right_type: str,
    spot: float,
    strike: float,
    days_to_maturity: float,
    volatility: float,
) -> float:
    total_vol = volatility * math.sqrt(days_to_maturity / 365)
    d1 = math.log(spot / strike) / total_vol + total_vol / 2
    sign = 1 if right_type == CALL else -1
    return sign * (
        spot * NormalDist().cdf(sign * d1)
        - strike * NormalDist().cdf(sign * (d1 - total_vol))
    )


def make_quote(
    row_id: int, right_type: str, strike: float, days_to_maturity: int, premium: float
) -> dict:
    """Build a warrant quote, using a large conversion ratio so the integer price preserves the premium's precision."""
    maturity = (
        f"{make_timestamp('14:00') + datetime.timedelta(days_to_maturity):%Y%m%d}"
    )
    terms = {
        "right_type": right_type,
        "strike": str(strike),
        "maturity": maturity,
        "conversion_ratio": str(10**12),
    }
    return make_warrant(
        row_id, str(row_id), price=f"-{round(premium * 10**12)}", **terms
    )


def test_screen_report_is_partitioned_by_poll_and_sorted_by_line_number(
    spark, land, out
):
    feed = [
        make_warrant(1, "low", trading_value="9", stock_name='콜,"추가"'),
        *[make_warrant(2, " high ", trading_value="10")] * 2,
        make_warrant(3, "last", trading_value="N/A"),
        make_warrant(4, "untraded", volume="0"),
        make_warrant(5, "junk", volume="1,200"),
        make_warrant(6, "other", volume="1,200", issuer="신영"),
    ]
    warrants.warrant_screen_report(spark, land(warrant_feed=feed), out)
    header, *lines = read_report_lines(
        f"{get_latest_report_path(spark, out, 'warrant_screen')}/{POLL_PARTITION}"
    )
    assert len(header.split(",")) == 14
    assert [line.split(",미래대우")[0] for line in lines] == [
        "high,",
        'low,"콜,""추가"""',
        "last,",
    ]
    assert_rows_equal(
        read_quarantine(spark, out, "warrant_screen").select("row_id"), [(5,)]
    )


def test_maturity_report_writes_key_value_pairs(spark, land, out):
    feed = [make_warrant(n, f"W{n}", volume=str(n)) for n in (5, 6, 7)]
    warrants.warrant_maturity_report(
        spark, land(warrant_feed=feed), out, maturity="20210412", volume_above=5
    )
    lines = read_report_lines(
        f"{get_latest_report_path(spark, out, 'warrant_maturity')}/{POLL_PARTITION}"
    )
    records = [dict(pair.split(":") for pair in line.split(", ")) for line in lines]
    assert [(len(record), record["stock_code"]) for record in records] == [
        (14, "W7"),
        (14, "W6"),
    ]


def test_rank_report_writes_each_ranking_with_header(spark, land, out):
    feed = [
        {
            "row_id": row_id,
            "ranking_id": 1,
            "rank_no": str(row_id),
            "trading_value": value,
        }
        for row_id, value in [(4, "+2"), (3, "x"), (2, "0"), (1, " 5 ")]
    ]
    warrants.warrant_rank_report(spark, land(warrant_rank_feed=feed), out)
    lines = read_report_lines(
        f"{get_latest_report_path(spark, out, 'warrant_rank')}/ranking_id=1"
    )
    assert lines == [",".join(RANKING_FIELDS), "1,,,,,,,,,,5", "4,,,,,,,,,,+2"]
    assert_rows_equal(
        read_quarantine(spark, out, "warrant_rank").select("row_id"), [(3,)]
    )


def test_reloading_a_poll_overwrites_only_that_poll(spark, land, out):
    feed = [
        make_warrant(1, "A", polled_at=make_timestamp("10:00")),
        make_warrant(2, "B"),
        make_warrant(3, None),
    ]
    warrants.load_warrant_quotes(spark, land(warrant_feed=feed), out)
    replacement_quote = make_warrant(
        4, "C", price="-5", net_change="-5", delta="x", maturity="20210230"
    )
    stored_df = warrants.load_warrant_quotes(
        spark, land(warrant_feed=[replacement_quote]), out
    )
    expected = [("A", None, None, 0), ("C", 5, -5, 2)]
    assert_rows_equal(
        stored_df.select("stock_code", "price", "net_change", "bad_fields"), expected
    )
    assert_rows_equal(
        read_quarantine(spark, out, warrants.QUOTE_TABLE).select("row_id"), [(3,)]
    )


def test_ranking_can_include_closed_warrants_and_filter_by_right_type(feed_frame):
    feed = [
        make_warrant(1, "closed", change_rate="+9", last_trade_date="20210309"),
        make_warrant(2, "last_day", change_rate="-1", last_trade_date="20210310"),
        make_warrant(3, "put", change_rate="5", right_type=PUT),
    ]
    quotes_df = get_latest_quotes(feed_frame("warrant_feed", feed))
    assert_rows_equal(
        rank_by_change(quotes_df, [1]).select("rank_no", "stock_code"),
        [(1, "put"), (2, "last_day")],
    )
    calls_df = rank_by_change(quotes_df, [1], CALL, exclude_closed=False)
    assert_rows_equal(
        calls_df.select("rank_no", "stock_code"), [(1, "closed"), (2, "last_day")]
    )


def test_implied_volatility_inverts_black_scholes(spark, land):
    cases = list(
        itertools.product(
            (CALL, PUT),
            (250, 390, 400, 410, 700),
            (1, 30, 700),
            (0.005, 0.02, 0.3, 4.9, 5.5),
        )
    )
    feed, expected = [], {}
    for row_id, (right_type, strike, days_to_maturity, volatility) in enumerate(cases):
        premium = option_value(right_type, 400, strike, days_to_maturity, volatility)
        time_value = premium - max(
            400 - strike if right_type == CALL else strike - 400, 0
        )
        if premium > 1e-9:
            feed.append(
                make_quote(row_id, right_type, strike, days_to_maturity, premium)
            )
            expected[str(row_id)] = (
                volatility if 0.01 < volatility < 5 and time_value >= 0.001 else None
            )
    invalid_quotes = [
        make_quote(-1, CALL, 400, 0, 5),
        make_quote(-2, "DC", 400, 9, 5),
        make_quote(-3, CALL, 0, 9, 5),
        make_quote(-4, PUT, 400, 9, 0),
    ]
    rows = warrants.warrant_implied_volatility(
        spark, land(warrant_feed=feed + invalid_quotes, series_feed=SPOTS)
    ).collect()
    assert {row.spot for row in rows} == {400}
    assert {row.stock_code: row.volatility for row in rows} == pytest.approx(
        expected, abs=1e-8
    )


def test_key_ratios_reconcile_computed_and_reported_values(spark, land):
    terms = {"price": "-500", "conversion_ratio": "100", "parity": "125.00"}
    feed = [
        make_warrant(1, "call", strike="320", gearing="80", breakeven="325", **terms),
        make_warrant(
            2, "put", right_type=PUT, strike="500", gearing="40", breakeven="", **terms
        ),
    ]
    assert_rows_equal(
        warrants.warrant_key_ratios(
            spark, land(warrant_feed=feed, series_feed=SPOTS)
        ).drop("polled_at"),
        [
            ("call", 400.0, 125.0, 80.0, 325.0, -18.75, 125.0, 80.0, 325.0, ""),
            (
                "put",
                400.0,
                125.0,
                80.0,
                495.0,
                23.75,
                125.0,
                40.0,
                None,
                "gearing,breakeven",
            ),
        ],
    )


def test_screen_filters_sort_order_and_limit_are_configurable(spark, land):
    rates = {"A": "+1.5", "B": "-2.5", "C": "-0.5", "D": "-9"}
    feed = [
        make_warrant(n, code, change_rate=rates[code], lp1="x" if code == "D" else "y")
        for n, code in enumerate(rates)
    ]
    data = land(
        warrant_feed=[
            *feed,
            make_warrant(9, "E", right_type=PUT, change_rate="-7", lp="y"),
        ]
    )
    report_df = warrants.warrant_screen_report(
        spark, data, right_type=CALL, provider="y", sort_code=3, limit=2
    )
    assert_rows_equal(report_df.select("line_no", "stock_code"), [(1, "B"), (2, "C")])
    screened_df = warrants.warrant_parameter_screens(spark, data, provider="x")
    assert_rows_equal(
        screened_df.select("screen_name", "stock_code"), [("chosen", "D")]
    )
    ranking_df = warrants.warrant_change_ranking(spark, data, sort_codes=[3], limit=2)
    assert_rows_equal(
        ranking_df.select("sort_code", "rank_no", "stock_code"),
        [(3, 1, "D"), (3, 2, "E")],
    )


def test_screen_changes_cover_all_polls_including_those_with_no_matches(
    spark, land, out
):
    polls = {
        "14:00": {"A": "9", "B": "5", "C": "1"},
        "14:10": {"A": "1", "B": "7", "C": "6"},
        "14:20": {"B": "junk"},
    }
    quotes = [
        (poll_time, code, volume)
        for poll_time, volumes in polls.items()
        for code, volume in volumes.items()
    ]
    feed = [
        make_warrant(n, code, polled_at=make_timestamp(poll_time), volume=volume)
        for n, (poll_time, code, volume) in enumerate(quotes)
    ]
    warrants.warrant_screen_changes(
        spark, land(warrant_feed=feed), out, sort_code=5, limit=2
    )
    report_path = get_latest_report_path(spark, out, "warrant_screen_changes")
    header = "stock_code,movement,place,previous_place"
    assert read_report_lines(f"{report_path}/{POLL_PARTITION}") == [
        header,
        "A,entered,1,",
        "B,entered,2,",
    ]
    assert read_report_lines(f"{report_path}/poll=20210310141000")[1:] == [
        "B,stayed,1,2",
        "C,entered,2,",
        "A,left,,1",
    ]
    assert read_report_lines(f"{report_path}/poll=20210310142000")[1:] == [
        "B,left,,1",
        "C,left,,2",
    ]
    assert_rows_equal(
        read_quarantine(spark, out, "warrant_screen_changes").select(
            "row_id", "volume"
        ),
        [(6, "junk")],
    )
