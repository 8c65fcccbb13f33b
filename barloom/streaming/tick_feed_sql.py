"""DuckDB reference queries for the final output of the per-tick streaming jobs."""

from barloom.functions.text_sql import integer, null_if_blank, number, tick_field

SUBSCRIBED_TICKS = f"""
SELECT DISTINCT tick_id, stock_code, real_type, ts, abs({integer(tick_field(10))}) AS price,
       {integer(tick_field(11))} AS net_change, {number(tick_field(12))} AS change_rate
FROM ticks
WHERE stock_code IN ('096530', '252670')
  AND len(list_filter(tick_fields, lambda entry: entry.fid IN (10, 11, 12))) > 0"""

BUY_INTENTS = f"""
SELECT DISTINCT tick_id, stock_code, ts, abs({integer(tick_field(10))}) AS tick_price,
       'buy' AS side, 20::BIGINT AS quantity, 112800::BIGINT AS order_price, '03' AS price_type
FROM ticks WHERE stock_code IN ('096530', '252670') AND tick_price < 112800"""

SESSION_STATES = f"""
SELECT DISTINCT tick_id, stock_code, ts, {null_if_blank(tick_field(215))} AS session_state,
       {null_if_blank(tick_field(20))} AS signal_time, {null_if_blank(tick_field(214))} AS time_to_open
FROM ticks WHERE real_type = '장시작시간'"""
