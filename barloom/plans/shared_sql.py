"""Common table expressions and SQL fragments shared by the DuckDB validation queries."""

from barloom.functions.text_sql import (
    parse_amount,
    integer,
    real_date,
    parse_timestamp,
    text,
    tick_field,
    trim_whitespace,
)

TARGET_EXPR = """CASE market_type WHEN '0' THEN 'kospi' WHEN '3' THEN 'elw' WHEN '8' THEN 'etf'
    WHEN '10' THEN 'kosdaq' WHEN '30' THEN 'kotc' WHEN '50' THEN 'konex' ELSE 'info' END"""

ENTRIES_CTE = """entries AS (
    SELECT market_type, stock_code, row_number() OVER (PARTITION BY market_type ORDER BY list_id, n) AS ordinal
    FROM (SELECT market_type, list_id, len(parts) AS parts_count,
                 unnest(parts) AS stock_code, generate_subscripts(parts, 1) AS n
          FROM (SELECT *, string_split(codes, ';') AS parts FROM code_lists))
    WHERE n < parts_count)"""

RAW_BARS_CTE = f"""landed_pages AS (SELECT DISTINCT * REPLACE ({trim_whitespace("stock_code")} AS stock_code) FROM bar_pages),
raw_bars AS (
    SELECT * EXCLUDE (bar), unnest(bar)
    FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no
          FROM landed_pages))"""

TYPED_BARS_CTE = f"""{RAW_BARS_CTE},
typed_bars AS (
    SELECT request_id, page_id, bar_no, bar_kind, market_type, stock_code, moment,
           CASE WHEN bar_kind IN ('min5', 'min30') THEN {parse_timestamp("moment")} IS NOT NULL
                ELSE {real_date("moment")} IS NOT NULL END AS real_moment,
           CASE WHEN {text("close_price")} = '0' THEN 0 ELSE {parse_amount("volume")} END AS volume,
           {parse_amount("trading_value")} AS trading_value, {parse_amount("open_price")} AS open_price,
           {parse_amount("high_price")} AS high_price, {parse_amount("low_price")} AS low_price,
           {parse_amount("close_price")} AS close_price
    FROM (SELECT *, {text("bar_time")} AS moment FROM raw_bars))"""

VALID_MINUTE_BAR_PREDICATE = """real_moment AND volume IS NOT NULL AND open_price IS NOT NULL
    AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL"""
VALID_BAR_PREDICATE = f"{VALID_MINUTE_BAR_PREDICATE} AND trading_value IS NOT NULL"

PRICED_CTE = "priced AS (SELECT DISTINCT * FROM day_bars WHERE close_price > 0)"

COMPARED_CTE = f"""{PRICED_CTE},
compared AS (
    SELECT *, lag(close_price) OVER days AS prev_close, lag(volume) OVER days AS prev_volume,
           close_price / lag(close_price) OVER days - 1 AS day_return, row_number() OVER days AS bar_no
    FROM priced WINDOW days AS (PARTITION BY stock_code ORDER BY dt))"""

TRADES_CTE = f"""trades AS (
    SELECT *, abs(signed) AS quantity FROM (
        SELECT DISTINCT tick_id, stock_code, ts, received_at, ts::DATE AS trade_date,
               abs({integer(tick_field(10))}) AS price, {integer(tick_field(15))} AS signed
        FROM ticks WHERE real_type = '주식체결' AND stock_code <> '')
    WHERE price <> 0 AND signed <> 0)"""

OHLCV_AGGREGATES = """first(price ORDER BY ts, tick_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY ts, tick_id) AS close_price, sum(quantity)::BIGINT AS volume"""

SERIES_CLOSES_CTE = """series_closes AS (
    SELECT DISTINCT symbol, series_date, close_price AS level
    FROM series_feed WHERE isfinite(close_price) AND close_price > 0)"""
