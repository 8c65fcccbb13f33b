"""DuckDB SQL reference queries for the day history jobs."""

from barloom.functions.text_sql import integer, real_date, trim_whitespace
from barloom.plans.shared_sql import (
    VALID_BAR_PREDICATE,
    PRICED_CTE,
    RAW_BARS_CTE,
    TARGET_EXPR,
    TYPED_BARS_CTE,
)

_PRICES = "open_price, high_price, low_price, close_price"
_RECENCY_RANK = "row_number() OVER (PARTITION BY stock_code ORDER BY dt DESC)::INT"
_MARKET_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY market_type, stock_code ORDER BY dt DESC)::INT"
)

OHLCV_HISTORY = f"""
SELECT stock_code, dt, {_RECENCY_RANK} - 1 AS row_no, {_PRICES}, volume
FROM (SELECT DISTINCT * FROM day_bars) WHERE dt <= '20200424'"""

OHLCV_VALUE_AS_OF = """
SELECT q.stock_code, base_dt, unnest(['open', 'high', 'low', 'close', 'volume', 'amount']) AS field_name,
       dt AS bar_dt, unnest([open_price, high_price, low_price, close_price, volume, NULL]) AS field_value
FROM (SELECT stock_code, unnest(['20200424', '20200730', '20210101']) AS base_dt FROM instruments) q
ASOF LEFT JOIN (SELECT DISTINCT * FROM day_bars) b ON q.stock_code = b.stock_code AND base_dt >= dt"""

LATEST_BARS_PER_CODE = f"""
SELECT stock_code, dt, {_RECENCY_RANK} AS recency, {_PRICES}, volume
FROM (SELECT DISTINCT * FROM day_bars) QUALIFY recency <= 60"""


def _build_resample_sql(period: str) -> str:
    return f"""WITH {PRICED_CTE},
bars AS (
    SELECT stock_code, min(dt) AS dt, last(market_type ORDER BY dt) AS market_type,
           first(open_price ORDER BY dt) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY dt) AS close_price,
           sum(volume)::BIGINT AS volume, sum(trading_value)::BIGINT AS trading_value, count(*)::INT AS day_count
    FROM (SELECT *, {real_date("dt")} AS bar_date FROM priced) WHERE bar_date IS NOT NULL
    GROUP BY stock_code, date_trunc('{period}', bar_date))
SELECT stock_code, dt, market_type, {_RECENCY_RANK} AS {period}_num, {_PRICES}, volume, trading_value, day_count
FROM bars"""


WEEK_BARS_FROM_DAYS = _build_resample_sql("week")
MONTH_BARS_FROM_DAYS = _build_resample_sql("month")

BAR_CONSTRAINT_REPORT = f"""
SELECT market_type, sum(copies)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER ({real_date("dt")} IS NULL) AS bad_dates,
       count(*) FILTER (length(stock_code) > 20 OR length(stock_name) > 200 OR length(market_type) > 2
           OR market_type <> '30' AND (greatest({_PRICES}, volume) > 2147483647
                                       OR least({_PRICES}, volume) < -2147483648)) AS too_wide,
       count(*) FILTER (least({_PRICES}, volume, trading_value) < 0) AS negative_values,
       count(*) FILTER (low_price > least(open_price, high_price, close_price)
           OR high_price < greatest(open_price, low_price, close_price)) AS bad_ranges,
       count(*) FILTER (close_price = 0 AND volume <> 0) AS volume_without_price,
       count(*) FILTER (day_num <> place) AS stale_numbers
FROM (SELECT *, {_MARKET_RECENCY_RANK} AS place FROM (SELECT *, count(*) AS copies FROM day_bars GROUP BY ALL))
GROUP BY market_type"""

SPLIT_DAY_BARS_BY_MARKET = f"""
SELECT {TARGET_EXPR} AS target, stock_code, stock_name, market_type, {_MARKET_RECENCY_RANK} AS day_num,
       dt, volume, trading_value, {_PRICES}
FROM (SELECT DISTINCT * FROM day_bars) WHERE market_type IN ('0', '10') AND dt <= '20200730'"""

RENUMBER_ONE_MARKET = f"""
SELECT stock_code, dt, market_type, fresh AS day_num, fresh <> stored AS changed
FROM (SELECT stock_code, dt, market_type, day_num AS stored,
             if(market_type = '0', {_MARKET_RECENCY_RANK}, day_num) AS fresh
      FROM (SELECT DISTINCT * FROM day_bars))"""

MISSING_BAR_GAPS = f"""
WITH dated AS (SELECT DISTINCT stock_code, dt FROM day_bars WHERE {real_date("dt")} IS NOT NULL),
neighbours AS (SELECT *, lead(dt) OVER (PARTITION BY stock_code ORDER BY dt) AS next_dt FROM dated)
SELECT stock_code, min(c.dt) AS first_missing, max(c.dt) AS last_missing, count(*)::INT AS missing_days
FROM neighbours n JOIN (SELECT DISTINCT dt FROM dated) c ON c.dt > n.dt AND c.dt < n.next_dt
GROUP BY stock_code, n.dt"""

BACKFILLED_DAYS = f"""WITH {TYPED_BARS_CTE},
dated AS (SELECT DISTINCT * FROM day_bars WHERE {real_date("dt")} IS NOT NULL),
holes AS (
    SELECT stock_code, c.dt, stock_name, market_type
    FROM (SELECT *, lead(dt) OVER (PARTITION BY stock_code ORDER BY dt) AS next_dt FROM dated) n
    JOIN (SELECT DISTINCT dt FROM dated) c ON c.dt > n.dt AND c.dt < n.next_dt),
candidates AS (
    FROM (SELECT * EXCLUDE (market_type), moment AS dt FROM typed_bars WHERE bar_kind = 'day' AND stock_code <> '')
    JOIN holes USING (stock_code, dt)),
filled AS (
    FROM candidates WHERE {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY page_id DESC, bar_no DESC) = 1),
numbers AS (
    SELECT stock_code, dt, {_MARKET_RECENCY_RANK} AS day_num
    FROM (SELECT stock_code, dt, market_type FROM day_bars UNION SELECT stock_code, dt, market_type FROM filled))
SELECT stock_code, dt,
       CASE WHEN page_id IS NOT NULL THEN 'filled' WHEN landed THEN 'rejected' ELSE 'not_landed' END AS outcome,
       page_id, filled.stock_name, filled.market_type, day_num, volume, trading_value, {_PRICES}
FROM holes LEFT JOIN filled USING (stock_code, dt) LEFT JOIN numbers USING (stock_code, dt)
LEFT JOIN (SELECT DISTINCT stock_code, dt, true AS landed FROM candidates) USING (stock_code, dt)"""

BACK_ADJUST_HISTORY = f"""WITH {RAW_BARS_CTE}, {PRICED_CTE},
fresh AS (
    SELECT stock_code, dt, last(price ORDER BY page_id, bar_no) AS price
    FROM (SELECT *, {trim_whitespace("bar_time")} AS dt, abs({integer("close_price")}) AS price FROM raw_bars)
    WHERE bar_kind = 'day' AND price > 0 GROUP BY ALL),
factors AS (
    SELECT stock_code, list_sort(list(price / close_price))[(count(*) + 1) // 2] AS factor
    FROM priced JOIN fresh USING (stock_code, dt) GROUP BY stock_code HAVING count(*) >= 5)
SELECT stock_code, dt, factor, open_price * factor AS open_price, high_price * factor AS high_price,
       low_price * factor AS low_price, close_price * factor AS close_price, volume / factor AS volume
FROM priced JOIN factors USING (stock_code) WHERE factor < 0.99 OR factor > 1.01"""
