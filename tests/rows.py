"""Factories for feed rows with sensible defaults. All values are synthetic test data."""

import datetime
from collections.abc import Sequence

from barloom.functions.ticks import TRADE
from barloom.sources.schemas import PRICES
from tests.support import make_timestamp


def make_bar(time: str | None, close: str | None = "100", **fields: str | None) -> dict:
    defaults = {**dict.fromkeys(PRICES, "100"), "volume": "7", "trading_value": "1"}
    return {**defaults, "bar_time": time, "close_price": close, **fields}


def page(page_id: int, code: str, bars: list | None, **fields: object) -> dict:
    defaults = {
        "request_id": page_id,
        "bar_kind": "day",
        "market_type": "0",
        "page_no": 1,
        "prev_next": "0",
    }
    response = {
        "status_code": 0,
        "received_at": make_timestamp("18:00"),
        "page_id": page_id,
        "stock_code": code,
        "bars": bars,
    }
    return {**defaults, **response, **fields}


def make_code_list(list_id: int, market: str, codes: str | None) -> dict:
    return {"list_id": list_id, "market_type": market, "codes": codes}


def make_day_bar(code: str, dt: str, close: int = 100, **fields: object) -> dict:
    defaults = {
        "stock_name": "stored",
        "market_type": "0",
        "day_num": 0,
        "volume": 10,
        "trading_value": 1,
    }
    return {
        **defaults,
        "stock_code": code,
        "dt": dt,
        **dict.fromkeys(PRICES, close),
        **fields,
    }


def dt_from_offset(day_offset: int) -> str:
    """Return the date `day_offset` days after 2020-01-01, formatted as yyyyMMdd."""
    return f"{datetime.date(2020, 1, 1) + datetime.timedelta(day_offset):%Y%m%d}"


def history(code: str, closes: Sequence[int], first_day: int = 0) -> list[dict]:
    return [
        make_day_bar(code, dt_from_offset(day_offset), int(close))
        for day_offset, close in enumerate(closes, first_day)
    ]


def tick(
    tick_id: int,
    clock: str,
    values: dict[int, str | None],
    delay: float = 0,
    **fields: object,
) -> dict:
    timestamps = {
        "ts": make_timestamp(clock),
        "received_at": make_timestamp(clock) + datetime.timedelta(seconds=delay),
    }
    tick_fields = [{"fid": fid, "val": value} for fid, value in values.items()]
    return {
        "tick_id": tick_id,
        "stock_code": "A",
        "real_type": TRADE,
        **timestamps,
        "tick_fields": tick_fields,
        **fields,
    }


def make_trade(
    tick_id: int, clock: str, price: int, quantity: int = 1, **fields: object
) -> dict:
    return tick(tick_id, clock, {10: str(price), 15: str(quantity)}, **fields)


def make_notice(
    event_id: int, side: str | None, unfilled: str | None, **fields: object
) -> dict:
    defaults = {
        "account_id": 1,
        "ts": make_timestamp("10:00"),
        "event_kind": "0",
        "order_no": "1",
        "stock_code": "A",
        "price": "+5",
    }
    return {
        **defaults,
        "event_id": event_id,
        "side": side,
        "unfilled": unfilled,
        **fields,
    }


def make_snapshot(row_id: int, code: str | None, **fields: object) -> dict:
    defaults = {
        "received_at": make_timestamp("13:00"),
        "market_type": "0",
        "standard_price": "100",
    }
    return {**defaults, "row_id": row_id, "stock_code": code, **fields}


def make_warrant(row_id: int, code: str | None, **fields: object) -> dict:
    terms = {
        "underlying": "KOSPI200",
        "issuer": "미래대우",
        "right_type": "콜",
        "maturity": "20210412",
    }
    return {
        **terms,
        "row_id": row_id,
        "polled_at": make_timestamp("14:00"),
        "stock_code": code,
        "volume": "1",
        **fields,
    }


def make_fetched_page(
    fetch_id: int, page_kind: str, url: str, text: str | None
) -> dict:
    defaults = {"stock_code": "A", "fetched_at": make_timestamp("20:00")}
    return {
        **defaults,
        "fetch_id": fetch_id,
        "page_kind": page_kind,
        "url": url,
        "page_text": text,
    }
