"""DuckDB SQL equivalents of the technical indicator jobs."""

from barloom.plans.shared_sql import COMPARED_CTE, PRICED_CTE

DAILY_CHANGE = f"""WITH {COMPARED_CTE}
SELECT stock_code, dt, close_price, prev_close, close_price - prev_close AS net_change,
       sign(net_change)::INT AS direction, 100 * net_change::DOUBLE / prev_close AS change_rate,
       CASE WHEN prev_volume > 0 THEN 100 * volume::DOUBLE / prev_volume END AS volume_ratio
FROM compared"""

HIGH_LOW_250 = f"""WITH {PRICED_CTE}
SELECT stock_code, dt, (count(*) OVER span)::INT AS bars_used,
       max(high_price) OVER span AS high_250, arg_max(dt, (high_price, dt)) OVER span AS high_dt,
       100 * (close_price - high_250)::DOUBLE / high_250 AS high_ratio,
       min(low_price) OVER span AS low_250, arg_max(dt, (-low_price, dt)) OVER span AS low_dt,
       100 * (close_price - low_250)::DOUBLE / low_250 AS low_ratio
FROM priced WHERE high_price > 0 AND low_price > 0
WINDOW span AS (PARTITION BY stock_code ORDER BY dt ROWS 249 PRECEDING)"""

YEAR_HIGH_LOW = f"""WITH {PRICED_CTE}
SELECT stock_code, dt, max(high_price) OVER so_far AS year_high, min(low_price) OVER so_far AS year_low,
       coalesce(high_price > max(high_price) OVER earlier, false) AS new_high,
       coalesce(low_price < min(low_price) OVER earlier, false) AS new_low
FROM priced WHERE high_price > 0 AND low_price > 0
WINDOW so_far AS (PARTITION BY stock_code, left(dt, 4) ORDER BY dt),
       earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

VOLUME_SURGES = f"""WITH {PRICED_CTE},
recent AS (
    SELECT *, CASE WHEN count(*) OVER span = 20 THEN sum(volume) OVER span END AS total FROM priced
    WINDOW span AS (PARTITION BY stock_code ORDER BY dt ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT stock_code, dt, volume, total / 20 AS mean_20, volume > 10000000 AS heavy,
       coalesce(total > 0 AND 20 * volume::HUGEINT >= 3 * total, false) AS surge
FROM recent WHERE heavy OR surge"""

MOVING_AVERAGE_CROSSINGS = f"""WITH {COMPARED_CTE},
sums AS (
    SELECT *, sum(close_price) OVER (days ROWS 4 PRECEDING) AS fast,
           sum(close_price) OVER (days ROWS 19 PRECEDING) AS slow, 4 * fast > slow AS above
    FROM compared WINDOW days AS (PARTITION BY stock_code ORDER BY dt))
SELECT stock_code, dt, if(above, 'up', 'down') AS crossing, fast / 5 AS mean_5, slow / 20 AS mean_20
FROM sums QUALIFY bar_no > 20 AND above <> lag(above) OVER (PARTITION BY stock_code ORDER BY dt)"""

MAX_DRAWDOWN = f"""WITH {PRICED_CTE},
falls AS (
    SELECT stock_code, dt, max(close_price) OVER (PARTITION BY stock_code ORDER BY dt) AS peak,
           (peak - close_price) / peak AS drawdown
    FROM priced),
worst AS (
    SELECT stock_code, drawdown, peak, CASE WHEN drawdown > 0 THEN dt END AS trough_dt
    FROM falls QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY drawdown DESC, dt) = 1)
SELECT stock_code, drawdown, max(dt) FILTER (dt < trough_dt AND close_price = peak) AS peak_dt, trough_dt,
       min(dt) FILTER (dt > trough_dt AND close_price >= peak) AS recovery_dt
FROM worst JOIN priced USING (stock_code) GROUP BY ALL"""

EXPONENTIAL_INDICATORS = f"""WITH RECURSIVE {COMPARED_CTE},
smoothed AS (
    SELECT stock_code, dt, bar_no, close_price::DOUBLE AS fast, close_price::DOUBLE AS slow,
           0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM compared WHERE bar_no = 1
    UNION ALL
    SELECT c.stock_code, c.dt, c.bar_no,
           fast + (close_price - fast) * 2 / 13, slow + (close_price - slow) * 2 / 27,
           gain + (greatest(close_price - prev_close, 0) - gain) / 14,
           loss + (greatest(prev_close - close_price, 0) - loss) / 14
    FROM smoothed s JOIN compared c ON c.stock_code = s.stock_code AND c.bar_no = s.bar_no + 1)
SELECT stock_code, dt, fast AS ema_12, slow AS ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed"""
