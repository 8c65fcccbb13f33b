"""Tests that the closed-form replay of execution notices matches a sequential reference implementation."""

import random

from barloom.operators import holdings
from barloom.operators.holdings import BUY, SELL
from barloom.plans.executions import holding_returns
from tests.rows import make_notice, make_trade
from tests.support import assert_rows_equal


def stepped(notices: list[dict]) -> list[tuple]:
    positions, results = {}, []
    for row in notices:
        key = (row["account_id"], row["stock_code"])
        is_filled = row["unfilled"] == "0"
        side = row["side"]
        is_held, is_filling, opened_by = positions.get(key, (False, False, None))
        if not is_held:
            event_class = "new_full" if is_filled else "new_partial"
            is_held = True
            is_filling = not is_filled
            opened_by = row["event_id"]
        elif side == BUY and is_filling:
            event_class = "buy_finished" if is_filled else "keep_buying"
            is_filling = not is_filled
        elif side == SELL:
            event_class = "sold_out" if is_filled else "partly_sold"
            is_held = not is_filled
        else:
            event_class = "rebuy" if side == BUY else "ignored"
        positions[key] = (is_held, is_filling, opened_by)
        results.append((row["event_id"], event_class, *positions[key]))
    return results


def test_replay_of_skewed_positions_matches_reference_across_slices(feed_frame):
    rng = random.Random(11)
    event_types = [
        (side, unfilled) for side in (BUY, SELL, "매수취소") for unfilled in ("0", "3")
    ]
    # Long runs of one event type make entire slices depend on state carried over from earlier slices.
    events = [
        event
        for _ in range(60)
        for event in [rng.choice(event_types)] * rng.choice([1, 2, 701, 900])
    ]
    notices = []
    for event in events:
        notices.append(make_notice(len(notices), *event))
        notices.append(
            make_notice(
                len(notices),
                *rng.choice(event_types),
                account_id=rng.choice([2, rng.randrange(3, 999)])
            )
        )
    executions_df = feed_frame(
        "executions", rng.sample(notices, len(notices)) + notices[:500]
    )
    replayed_df = holdings.replay_notices(holdings.get_position_notices(executions_df))
    assert_rows_equal(
        replayed_df.select("event_id", "event_class", "held", "filling", "opened_by"),
        stepped(notices),
    )


def test_sell_can_open_holding_and_closing_preserves_filling_flag(feed_frame):
    notices = [
        make_notice(1, SELL, "5"),
        make_notice(2, SELL, "00"),
        make_notice(3, SELL, " 0 ", price="-7"),
        make_notice(4, SELL, "0"),
    ]
    holdings_df = holdings.build_holdings(feed_frame("executions", notices))
    expected = [(1, True, 5, 7), (4, False, 5, None)]
    assert_rows_equal(
        holdings_df.select("opened_by", "filling", "open_price", "close_price"),
        expected,
    )


def test_computes_returns_only_for_holdings_opened_by_buy(spark, land):
    fills = [
        ("A", BUY, "200"),
        ("A", SELL, "+250"),
        ("A", BUY, "-400"),
        ("B", SELL, "10"),
        ("C", BUY, "10"),
    ]
    notices = [
        make_notice(n, side, "0", stock_code=code, price=price)
        for n, (code, side, price) in enumerate(fills)
    ]
    trades = [
        make_trade(2, "09:00", 1),
        make_trade(1, "15:00", 300),
        make_trade(3, "15:00", 20, stock_code="B"),
    ]
    assert_rows_equal(
        holding_returns(spark, land(executions=notices, ticks=trades)).drop(
            "opened_by", "account_id"
        ),
        [
            ("A", True, True, 200, 250, 25.0),
            ("A", True, False, 400, 300, -25.0),
            ("B", False, False, 10, 20, None),
            ("C", True, False, 10, None, None),
        ],
    )
