"""Tests for lookups, resampling and indicators on price histories small enough to verify by hand."""

import random

import pytest

from barloom.operators import history, indicators
from barloom.operators.recency import get_latest_bars
from barloom.plans import ticks
from barloom.plans.landing import period_bar_audit
from barloom.plans.technicals import price_trigger_backtest
from tests import rows
from tests.rows import make_day_bar, dt_from_offset
from tests.support import assert_rows_equal


@pytest.fixture
def bars(feed_frame):
    return lambda day_bars: feed_frame("day_bars", day_bars)


@pytest.mark.parametrize(("cap", "kept"), [(0, 3), (2, 2), (3, 3), (9, 3)])
def test_cap_limits_latest_bars_and_zero_means_unlimited(bars, cap, kept):
    latest_df = get_latest_bars(bars(rows.history("A", [1, 2, 3])), cap)
    assert_rows_equal(
        latest_df.select("recency", "close_price"), [(1, 3), (2, 2), (3, 1)][:kept]
    )


def test_history_filters_by_stock_code_and_base_date(bars):
    bars_df = bars(rows.history("A", [1, 2, 3]) * 2 + rows.history("B", [4]))
    assert_rows_equal(
        history.get_history_until(bars_df, dt_from_offset(1), ["A"]).select(
            "row_no", "close_price"
        ),
        [(0, 2), (1, 1)],
    )


def test_weekly_bar_spans_year_boundary_and_market_change(bars):
    day_bars = [
        make_day_bar("A", "20201228", 1),
        make_day_bar("A", "20210103", 5, market_type="10"),
        make_day_bar("A", "20210104", 3),
    ]
    weekly_df = history.resample_bars(
        bars([*day_bars, make_day_bar("A", "00000000")]), "week"
    )
    assert_rows_equal(
        weekly_df.select(
            "week_num", "dt", "market_type", "open_price", "close_price", "day_count"
        ),
        [(2, "20201228", "10", 1, 5, 2), (1, "20210104", "0", 3, 3, 1)],
    )


@pytest.mark.parametrize("span", [1, 2, 7])
def test_rolling_extremes_match_brute_force_and_break_ties_by_latest_date(bars, span):
    closes = random.Random(span).choices(range(1, 6), k=40)
    expected = []
    for day in range(len(closes)):
        window_days = range(day, max(day - span, -1), -1)
        expected.append(
            (
                dt_from_offset(day),
                *(
                    dt_from_offset(agg_fn(window_days, key=closes.__getitem__))
                    for agg_fn in (max, min)
                ),
            )
        )
    extremes_df = indicators.compute_rolling_extremes(
        bars(rows.history("A", closes)), span
    )
    assert_rows_equal(extremes_df.select("dt", "high_dt", "low_dt"), expected)


@pytest.mark.parametrize("span", [3, 8, 9, 250])
def test_rolling_extreme_expires_after_exactly_one_window(bars, span):
    day_bars = rows.history("A", [9, 1, *[5] * span])
    high_days = [0] * span + [span, span + 1]
    low_days = [0, *[1] * span, span + 1]
    assert_rows_equal(
        indicators.compute_rolling_extremes(bars(day_bars), span).select(
            "dt", "bars_used", "high_dt", "low_dt"
        ),
        [
            (
                dt_from_offset(day),
                min(day + 1, span),
                dt_from_offset(high_days[day]),
                dt_from_offset(low_days[day]),
            )
            for day in range(span + 2)
        ],
    )


def test_max_drawdown_uses_latest_peak_and_earliest_trough(bars):
    day_bars = (
        rows.history("A", [10, 8, 10, 5, 20, 10])
        + rows.history("rises", [1, 2])
        + rows.history("down", [4, 3])
    )
    assert_rows_equal(
        indicators.compute_max_drawdowns(bars(day_bars)),
        [
            ("A", 0.5, dt_from_offset(2), dt_from_offset(3), dt_from_offset(4)),
            ("rises", 0.0, None, None, None),
            ("down", 0.25, dt_from_offset(0), dt_from_offset(1), None),
        ],
    )


def test_ema_state_carries_across_arrow_batches(spark, bars):
    closes = {code: random.Random(code).choices(range(1, 99), k=11) for code in "ABC"}
    bars_df = bars([row for code in closes for row in rows.history(code, closes[code])])
    expected = indicators.compute_ema_and_rsi(bars_df).collect()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    assert_rows_equal(
        indicators.compute_ema_and_rsi(session.createDataFrame(bars_df.toArrow())),
        expected,
    )


def test_large_volumes_are_compared_without_precision_loss(bars):
    baseline_volume = 2**61
    day_bars = [
        make_day_bar(
            code,
            dt_from_offset(day),
            volume=last_volume if day == 20 else baseline_volume,
        )
        for code, last_volume in {
            "at": 3 * baseline_volume,
            "below": 3 * baseline_volume - 1,
        }.items()
        for day in range(21)
    ]
    assert_rows_equal(
        indicators.find_volume_alerts(bars(day_bars))
        .filter("surge")
        .select("stock_code"),
        [("at",)],
    )


def test_period_audit_classifies_each_outcome(spark, land):
    week_dates = [f"2021030{day}" for day in range(1, 6)]
    matching_fields = {"volume": "50"}
    cases = {
        "same": matching_fields,
        "volume_differs": {"volume": "51"},
        "range_differs": {**matching_fields, "high_price": "120"},
        "open_or_close_differs": {
            **matching_fields,
            "open_price": "99",
            "low_price": "99",
        },
        "partly_stored": matching_fields,
        "not_stored": matching_fields,
    }
    day_bars = [
        make_day_bar(code, dt) for code in list(cases)[:5] for dt in week_dates
    ][:-1] + [make_day_bar("unfinished", "20210308")]
    pages = [
        rows.page(
            n, code, [rows.make_bar(week_dates[0], **cases[code])], bar_kind="week"
        )
        for n, code in enumerate(cases)
    ]
    pages.append(
        rows.page(
            9,
            "unfinished",
            [rows.make_bar("20210308", **matching_fields)],
            bar_kind="week",
        )
    )
    audit_by_code = {
        row.stock_code: row
        for row in period_bar_audit(
            spark, land(day_bars=day_bars, bar_pages=pages)
        ).collect()
    }
    assert {code: row.outcome for code, row in audit_by_code.items()} == dict(
        zip(cases, cases), unfinished="partly_stored"
    )
    assert (
        audit_by_code["range_differs"].landed_high,
        audit_by_code["range_differs"].stored_high,
    ) == (120, 100)


def simulate_positions(
    bars: list[dict], threshold_percent: int, max_holding_bars: int
) -> list[tuple]:
    positions, index = [], 1
    while index < len(bars) - 1:
        target_price = bars[index - 1]["close_price"]
        has_entry_signal, index = (
            bars[index]["close_price"] * 100 < target_price * threshold_percent,
            index + 1,
        )
        if has_entry_signal:
            entry_bar = bars[index]
            target_hits = [
                bar["close_price"] >= target_price
                for bar in bars[index : index + max_holding_bars]
            ]
            index += (
                target_hits.index(True) + 1 if any(target_hits) else max_holding_bars
            )
            exit_fields = "held", None, bars[-1]["close_price"]
            if index < len(bars):
                exit_fields = (
                    "recovered" if any(target_hits) else "timed_out",
                    bars[index]["dt"],
                    bars[index]["open_price"],
                )
            positions.append(
                (
                    entry_bar["stock_code"],
                    entry_bar["dt"],
                    entry_bar["open_price"],
                    target_price,
                    *exit_fields,
                )
            )
    return [(*position, 20 * (position[-1] - position[2])) for position in positions]


@pytest.mark.parametrize(("percent", "longest_hold"), [(97, 10), (99, 1)])
def test_backtest_matches_sequential_reference(spark, land, percent, longest_hold):
    rng = random.Random(4)
    histories = [
        [
            make_day_bar(
                f"C{n}",
                dt_from_offset(day),
                rng.randint(94, 103),
                open_price=rng.randint(1, 200),
            )
            for day in range(n)
        ]
        for n in range(70)
    ]
    invalid_bars = [
        make_day_bar("C9", "00000000", 900),
        make_day_bar("C9", dt_from_offset(80), 0),
        make_day_bar("C9", dt_from_offset(81), open_price=0),
    ]
    data_dir = land(
        day_bars=[bar for bars in histories for bar in bars] * 2 + invalid_bars
    )
    expected = [
        position
        for bars in histories
        for position in simulate_positions(bars, percent, longest_hold)
    ]
    assert {position[4] for position in expected} == {"recovered", "timed_out", "held"}
    assert_rows_equal(
        price_trigger_backtest(
            spark, data_dir, below_percent=percent, longest_hold=longest_hold
        ),
        expected,
    )


def test_trade_value_overflow_returns_null_totals(spark, land):
    large_value = 10**18 - 1
    data_dir = land(
        ticks=[
            rows.make_trade(1, "09:00", 5, 2),
            rows.make_trade(2, "09:01", large_value, large_value),
            rows.make_trade(3, "09:02", 5),
        ]
    )
    assert_rows_equal(
        ticks.day_bars_from_ticks(spark, data_dir).select("volume", "value_won"),
        [(large_value + 3, None)],
    )
    totals_df = ticks.tick_running_totals(spark, data_dir).select(
        "day_volume", "day_value"
    )
    assert_rows_equal(
        totals_df, [(2, 10), (large_value + 2, None), (large_value + 3, None)]
    )
