"""DuckDB reference queries for the final output of the market monitors."""

from barloom.functions.text_sql import integer, tick_field
from barloom.plans.shared_sql import PRICED_CTE, TRADES_CTE

DROP_ALERTS = f"""WITH {TRADES_CTE}, {PRICED_CTE},
closes AS (SELECT stock_code, last(close_price ORDER BY dt) AS reference_close FROM priced GROUP BY stock_code)
SELECT stock_code, trade_date, tick_id, ts, price, reference_close
FROM trades JOIN closes USING (stock_code) WHERE 100 * price::HUGEINT < 97 * reference_close::HUGEINT
QUALIFY tick_id = min(tick_id) OVER (PARTITION BY stock_code, trade_date)"""

QUOTE_BOARD = f"""
SELECT stock_code, last(traded ORDER BY ts, tick_id) FILTER (traded > 0) AS price,
       last(ask ORDER BY ts, tick_id) FILTER (ask > 0) AS best_ask,
       last(bid ORDER BY ts, tick_id) FILTER (bid > 0) AS best_bid, max(ts) AS last_ts
FROM (SELECT *, abs({integer(tick_field(10))}) AS traded, abs({integer(tick_field(27))}) AS ask,
             abs({integer(tick_field(28))}) AS bid
      FROM ticks WHERE stock_code <> '')
GROUP BY stock_code"""

FEED_GAPS = """
SELECT stock_code, lag(ts) OVER (PARTITION BY stock_code, ts::DATE ORDER BY ts) AS silent_from,
       ts AS silent_until, date_sub('second', silent_from, ts) AS silent_seconds
FROM ticks WHERE stock_code <> '' QUALIFY ts > silent_from + INTERVAL 30 MINUTE"""
