"""Explicit schemas for the landed feeds. Schemas are never inferred, and columns are resolved by name."""

from collections.abc import Iterable

PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")
# Raw bar fields and the numeric columns that are stored. Minute bars have no trading value.
BAR_FIELDS = ("bar_time", *OHLCV, "trading_value", "change_rate")
AMOUNTS = ("volume", "trading_value", *PRICES)
MINUTE_AMOUNTS = ("volume", *PRICES)
MINUTE_INTERVALS = (5, 30)

# The 45 fields of a fundamentals snapshot in feed order, mapped to their target data types.
SNAPSHOT_FIELDS = {
    "stock_code": "string",
    "stock_name": "string",
    "settlement_month": "bigint",
    "face_value": "double",
    "capital": "bigint",
    "listed_stock": "bigint",
    "credit_ratio": "double",
    "record_high": "double",
    "record_low": "double",
    "market_capitalization": "bigint",
    "market_capitalization_weight": "bigint",
    "foreigner_burnout_rate": "double",
    "substitute_price": "bigint",
    "price_earnings_ratio": "double",
    "earnings_per_share": "bigint",
    "return_on_equity": "double",
    "price_on_book_value_ratio": "double",
    "enterprise_value": "double",
    "bookvalue_per_share": "bigint",
    "turnover": "bigint",
    "business_profit": "bigint",
    "net_profit": "bigint",
    "high_price_250": "bigint",
    "low_price_250": "bigint",
    "open_price": "bigint",
    "high_price": "bigint",
    "low_price": "bigint",
    "upper_limit_price": "bigint",
    "lower_limit_price": "bigint",
    "standard_price": "bigint",
    "estimated_settlement_price": "bigint",
    "estimated_settlement_amount": "bigint",
    "high_price_date_250": "string",
    "high_price_ratio_250": "double",
    "low_price_date_250": "string",
    "low_price_ratio_250": "double",
    "close_price": "bigint",
    "contrast_symbol": "bigint",
    "net_change": "bigint",
    "fluctuation_rate": "double",
    "volume": "bigint",
    "trade_contrast": "double",
    "face_value_unit": "string",
    "outstanding_stock": "bigint",
    "distribution_ratio": "double",
}

# The 39 fields of a warrant poll in feed order, mapped to their target data types.
WARRANT_FIELDS = {
    "stock_code": "string",
    "issuer": "string",
    "series_no": "string",
    "underlying": "string",
    "right_type": "string",
    "maturity": "date",
    "price": "bigint",
    "change_sign": "string",
    "net_change": "bigint",
    "change_rate": "double",
    "volume": "bigint",
    "volume_ratio": "double",
    "trading_value": "bigint",
    "prev_volume": "bigint",
    "ask": "bigint",
    "bid": "bigint",
    "parity": "double",
    "gearing": "double",
    "breakeven_rate": "double",
    "capital_support": "double",
    "theoretical": "double",
    "implied_vol": "double",
    "delta": "double",
    "leverage": "double",
    "strike": "double",
    "conversion_ratio": "double",
    "lp_ratio": "double",
    "breakeven": "double",
    "last_trade_date": "date",
    "listing_date": "date",
    "lp_first_supply": "date",
    "stock_name": "string",
    "days_left": "bigint",
    "disparity": "double",
    "lp": "string",
    "lp1": "string",
    "lp2": "string",
    "xray_clearing": "string",
    "xray_margin100": "string",
}

# The 11 fields of a warrant ranking in feed order.
RANKING_FIELDS = (
    "rank_no",
    "stock_code",
    "stock_name",
    "price",
    "change_sign",
    "net_change",
    "change_rate",
    "ask_left",
    "bid_left",
    "volume",
    "trading_value",
)


def minute_kind(minutes: int) -> str:
    """Return the ``bar_kind`` value for the given bar interval in minutes."""
    return f"min{minutes}"


def _build_string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


FEED_SCHEMAS = {
    "instruments": "stock_code string, stock_name string, themes array<string>",
    "code_lists": "list_id bigint, market_type string, codes string",
    "code_book": "book string, code_no int, code_name string, code_text string",
    "day_bars": (
        "stock_code string, stock_name string, market_type string, day_num int, dt string, volume bigint, "
        "trading_value bigint, close_price bigint, open_price bigint, high_price bigint, low_price bigint"
    ),
    "bar_pages": (
        "page_id bigint, request_id bigint, bar_kind string, market_type string, stock_code string, "
        "page_no int, prev_next string, status_code int, received_at timestamp_ntz, "
        f"bars array<struct<{_build_string_schema(BAR_FIELDS)}>>"
    ),
    "snapshot_feed": (
        f"row_id bigint, received_at timestamp_ntz, market_type string, {_build_string_schema(SNAPSHOT_FIELDS)}"
    ),
    "warrant_feed": f"row_id bigint, polled_at timestamp_ntz, {_build_string_schema(WARRANT_FIELDS)}",
    "warrant_rank_feed": (
        f"row_id bigint, ranking_id bigint, polled_at timestamp_ntz, {_build_string_schema(RANKING_FIELDS)}"
    ),
    "ticks": (
        "tick_id bigint, stock_code string, real_type string, ts timestamp_ntz, received_at timestamp_ntz, "
        "tick_fields array<struct<fid int, val string>>"
    ),
    "executions": (
        "event_id bigint, account_id bigint, ts timestamp_ntz, event_kind string, order_no string, "
        "stock_code string, stock_name string, side string, unfilled string, price string"
    ),
    "fetched_pages": (
        "fetch_id bigint, page_kind string, stock_code string, url string, fetched_at timestamp_ntz, "
        "page_text string"
    ),
    "series_feed": (
        "symbol string, series_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint"
    ),
}
