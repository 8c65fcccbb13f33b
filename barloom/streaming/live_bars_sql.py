"""DuckDB reference queries for the final output of the streaming bar jobs."""

from barloom.plans.shared_sql import (
    VALID_BAR_PREDICATE,
    OHLCV_AGGREGATES,
    TRADES_CTE,
    TYPED_BARS_CTE,
)

LIVE_MINUTE_BARS = f"""WITH {TRADES_CTE}
SELECT stock_code, strftime(time_bucket(INTERVAL 5 MINUTE, ts), '%Y%m%d%H%M%S') AS conclusion_time,
       {OHLCV_AGGREGATES}, count(*) AS trades
FROM trades WHERE received_at <= ts + INTERVAL 10 MINUTE GROUP BY ALL"""

UPSERTED_DAY_BARS = f"""WITH {TYPED_BARS_CTE}
SELECT market_type, stock_code, moment AS dt, page_id, volume, trading_value,
       open_price, high_price, low_price, close_price
FROM typed_bars WHERE bar_kind = 'day' AND stock_code <> '' AND {VALID_BAR_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY market_type, stock_code, moment ORDER BY page_id DESC, bar_no DESC) = 1"""
