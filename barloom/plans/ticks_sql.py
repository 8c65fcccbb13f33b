"""DuckDB SQL equivalents of the batch tick jobs, excluding the approximate ones."""

from barloom.functions.text_sql import (
    integer,
    null_if_blank,
    tick_field,
    trim_whitespace,
)
from barloom.plans.shared_sql import OHLCV_AGGREGATES, RAW_BARS_CTE, TRADES_CTE

DECODE_TICK_FIELDS = f"""
SELECT tick_id, entry_no, stock_code, real_type, entry.fid AS fid, code_name AS field_name,
       {trim_whitespace("entry.val")} AS val
FROM (SELECT *, unnest(tick_fields) AS entry, generate_subscripts(tick_fields, 1)::INT AS entry_no
      FROM (SELECT DISTINCT * FROM ticks))
LEFT JOIN code_book ON book = real_type AND code_no = entry.fid"""

DAY_BARS_FROM_TICKS = f"""WITH {TRADES_CTE}
SELECT stock_code, strftime(trade_date, '%Y%m%d') AS dt, stock_name,
       row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC)::INT AS day_num,
       {OHLCV_AGGREGATES}, sum(price * quantity)::BIGINT AS value_won
FROM trades LEFT JOIN instruments USING (stock_code) GROUP BY stock_code, trade_date, stock_name"""

MINUTE_BARS_FROM_TICKS = f"""WITH {TRADES_CTE},
slotted AS (
    SELECT *, strftime(time_bucket(to_minutes(bar_minutes), ts), '%Y%m%d%H%M%S') AS conclusion_time
    FROM (SELECT *, unnest([5, 30]) AS bar_minutes FROM trades))
SELECT bar_minutes, stock_code, conclusion_time,
       row_number() OVER (PARTITION BY bar_minutes, stock_code ORDER BY conclusion_time DESC)::INT AS min_num,
       {OHLCV_AGGREGATES}
FROM slotted GROUP BY bar_minutes, stock_code, conclusion_time"""

TICK_RUNNING_TOTALS = f"""WITH {TRADES_CTE}
SELECT tick_id, stock_code, ts, (sum(quantity) OVER so_far)::BIGINT AS day_volume,
       (sum(price * quantity) OVER so_far)::BIGINT AS day_value, first_value(price) OVER so_far AS day_open,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low,
       100 * sum(greatest(signed, 0)) OVER so_far / nullif(sum(greatest(-signed, 0)) OVER so_far, 0) AS strength
FROM trades WINDOW so_far AS (PARTITION BY stock_code, trade_date ORDER BY ts, tick_id)"""

TICK_CAPTURE_AUDIT = f"""WITH {TRADES_CTE}, {RAW_BARS_CTE},
broker AS (
    FROM (SELECT stock_code, {trim_whitespace("bar_time")} AS dt, page_id, bar_no, abs({integer("high_price")}) AS high,
                 abs({integer("low_price")}) AS low, abs({integer("volume")}) AS broker_volume
          FROM raw_bars WHERE bar_kind = 'day')
    WHERE high IS NOT NULL AND low IS NOT NULL AND broker_volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY page_id DESC, bar_no DESC) = 1)
SELECT stock_code, dt, count(*) AS trades, sum(quantity)::BIGINT AS tick_volume, broker_volume,
       tick_volume / nullif(broker_volume, 0) AS captured,
       CASE WHEN broker_volume IS NOT NULL THEN count(*) FILTER (price < low OR price > high) END AS outside_range
FROM (SELECT *, strftime(ts, '%Y%m%d') AS dt FROM trades) LEFT JOIN broker USING (stock_code, dt)
GROUP BY stock_code, dt, broker_volume"""

TRADES_BY_SESSION_STATE = f"""WITH {TRADES_CTE},
signals AS (
    FROM (SELECT tick_id, ts, ts::DATE AS signal_date, {null_if_blank(tick_field(215))} AS state
          FROM ticks WHERE real_type = '장시작시간')
    WHERE state IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ts ORDER BY tick_id DESC) = 1)
SELECT stock_code, trade_date, coalesce(state, 'none') AS session_state, count(*) AS trades,
       sum(quantity)::BIGINT AS volume, sum(price::HUGEINT * quantity) / sum(quantity) AS mean_price
FROM trades t ASOF LEFT JOIN signals s ON trade_date = signal_date AND t.ts >= s.ts GROUP BY ALL"""
