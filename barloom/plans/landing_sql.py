"""DuckDB SQL for the jobs over landed bar pages."""

from barloom.functions.text_sql import (
    parse_amount,
    integer,
    real_date,
    parse_timestamp,
    text,
)
from barloom.plans.shared_sql import (
    VALID_BAR_PREDICATE,
    ENTRIES_CTE,
    PRICED_CTE,
    RAW_BARS_CTE,
    TYPED_BARS_CTE,
)
from barloom.sources.schemas import BAR_FIELDS, PRICES

_OHLCV = (*PRICES, "volume")
_OHLCV_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in _OHLCV)

REQUEST_PAGE_AUDIT = f"""WITH {RAW_BARS_CTE}
SELECT request_id, last(bar_kind ORDER BY page_no, page_id) AS bar_kind,
       last(stock_code ORDER BY page_no, page_id) AS stock_code,
       (SELECT count(*) FROM bar_pages p WHERE p.request_id = l.request_id) AS delivered,
       count(*) AS page_count, sum(coalesce(len(bars), 0))::BIGINT AS bar_count,
       CASE WHEN bool_or(status_code <> 0) THEN 'failed'
            WHEN list(page_no ORDER BY page_no) <> generate_series(1, count(*)) THEN 'gap'
            WHEN last(prev_next ORDER BY page_no, page_id) = '2' THEN 'unfinished'
            WHEN bar_count = 0 THEN 'empty' ELSE 'complete' END AS outcome
FROM landed_pages l GROUP BY request_id"""

BAR_REJECT_REPORT = f"""WITH {RAW_BARS_CTE},
fields AS (
    SELECT *, {text("raw_value")} AS value
    FROM (SELECT page_id, bar_no::INT AS bar_no, stock_code, bar_kind, {text("close_price")} = '0' AS untraded,
                 unnest({list(BAR_FIELDS)}) AS field_name, unnest([{", ".join(BAR_FIELDS)}]) AS raw_value
          FROM raw_bars))
SELECT page_id, bar_no, field_name, stock_code,
       CASE WHEN field_name = 'change_rate' OR field_name = 'volume' AND untraded THEN NULL
            WHEN field_name <> 'bar_time' THEN if({parse_amount("value")} IS NULL, 'not_integer', NULL)
            WHEN value = '' THEN 'blank_time'
            WHEN bar_kind IN ('min5', 'min30') THEN if({parse_timestamp("value")} IS NULL, 'bad_time', NULL)
            WHEN {real_date("value")} IS NULL THEN 'bad_time' END AS reason,
       raw_value
FROM fields WHERE reason IS NOT NULL"""

DECODE_STATUS_CODES = """
SELECT DISTINCT page_id, request_id, status_code, code_no IS NOT NULL AS known, code_name, code_text
FROM bar_pages LEFT JOIN code_book ON book = 'status' AND code_no = abs(status_code::BIGINT)"""

COLLECTION_COUNTS = f"""WITH {ENTRIES_CTE}, {RAW_BARS_CTE},
per_code AS (
    SELECT bar_kind, market_type, stock_code, count(DISTINCT request_id) AS requests, count(*) AS page_count,
           count(*) FILTER (status_code <> 0) AS failed_pages, sum(coalesce(len(bars), 0))::BIGINT AS bar_count
    FROM landed_pages GROUP BY ALL)
SELECT *, count(*) OVER market AS market_codes, (sum(bar_count) OVER market)::BIGINT AS market_bars,
       (SELECT count(*) FROM entries e WHERE e.market_type = c.market_type) AS listed_codes
FROM per_code c WINDOW market AS (PARTITION BY bar_kind, market_type)"""

DAY_SUMMARY_REPORT = f"""WITH {ENTRIES_CTE}, {RAW_BARS_CTE},
newest AS (
    FROM raw_bars WHERE bar_kind = 'summary'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY page_id, bar_no) = 1)
FROM (SELECT request_id,
             (SELECT min(ordinal) FROM entries e
              WHERE e.market_type = n.market_type AND e.stock_code = n.stock_code AND e.stock_code <> '') AS ordinal,
             stock_code, coalesce(stock_name, '') AS stock_name, {text("bar_time")} AS dt,
             {", ".join(f"{parse_amount(name)} AS {name}" for name in _OHLCV)}, {text("change_rate")} AS change_rate
      FROM newest n LEFT JOIN instruments USING (stock_code))
WHERE {_OHLCV_NOT_NULL}"""

OHLCV_FIRST_PAGE = f"""WITH {RAW_BARS_CTE},
chosen AS (
    SELECT page_id, bars FROM landed_pages
    WHERE bar_kind = 'day' AND page_no = 1 AND status_code = 0 AND stock_code <> ''
    QUALIFY page_id = max(page_id) OVER (PARTITION BY stock_code))
FROM (SELECT stock_code, (bar_no - 1)::INT AS row_no, page_id, {text("bar_time")} AS dt,
             {", ".join(f"{integer(name)} AS {name}" for name in _OHLCV)}
      FROM raw_bars JOIN chosen USING (page_id) WHERE {text("bars[1].bar_time")} <> '')
WHERE {_OHLCV_NOT_NULL}"""

UPSERT_CHANGE_LOG = f"""WITH {TYPED_BARS_CTE},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code, moment) AS versions
    FROM typed_bars WHERE bar_kind = 'day' AND stock_code <> '' AND {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY stock_code, moment ORDER BY page_id DESC, bar_no DESC) = 1)
SELECT w.stock_code, moment AS dt,
       CASE WHEN s.dt IS NULL THEN 'insert'
            WHEN {" AND ".join(f"s.{name} = w.{name}" for name in (*_OHLCV, "trading_value"))} THEN 'same'
            ELSE 'update' END AS action,
       versions, s.close_price AS old_close, w.close_price AS new_close,
       s.volume AS old_volume, w.volume AS new_volume
FROM winners w LEFT JOIN (SELECT DISTINCT * FROM day_bars) s ON s.stock_code = w.stock_code AND s.dt = moment"""

PERIOD_BAR_AUDIT = f"""WITH {TYPED_BARS_CTE}, {PRICED_CTE},
landed AS (
    SELECT *, date_trunc(if(bar_kind = 'week', 'week', 'month'), {real_date("moment")})::DATE AS period_start
    FROM typed_bars WHERE bar_kind IN ('week', 'month') AND stock_code <> '' AND {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY stock_code, bar_kind, period_start ORDER BY page_id DESC, bar_no DESC) = 1),
rolled AS (
    SELECT stock_code, bar_kind, date_trunc(bar_kind, {real_date("dt")})::DATE AS period_start, count(*) AS day_count,
           [arg_min(open_price, dt), max(high_price), min(low_price), arg_max(close_price, dt)] AS prices,
           sum(volume)::BIGINT AS stored_volume
    FROM (SELECT *, unnest(['week', 'month']) AS bar_kind FROM priced) GROUP BY ALL),
days AS (SELECT DISTINCT {real_date("dt")} AS day FROM day_bars WHERE day IS NOT NULL),
around AS (SELECT unnest([min(day) - 3, min(day) - 2, min(day) - 1, max(day) + 1, max(day) + 2, max(day) + 3]) AS near,
                  unnest([-1, -1, -1, 1, 1, 1]) AS side FROM days),
calendar AS (
    SELECT bar_kind, date_trunc(bar_kind, day)::DATE AS period_start, count(*) AS trading_days
    FROM (SELECT day, unnest(['week', 'month']) AS bar_kind
          FROM (FROM days UNION ALL
                SELECT if(side < 0, max(near), min(near)) FROM around WHERE isodow(near) <= 5 GROUP BY side))
    GROUP BY ALL)
SELECT stock_code, bar_kind, period_start,
       CASE WHEN prices IS NULL THEN 'not_stored'
            WHEN prices = [open_price, high_price, low_price, close_price] AND volume = stored_volume THEN 'same'
            WHEN day_count < trading_days THEN 'partly_stored'
            WHEN prices[1] <> open_price OR prices[4] <> close_price THEN 'open_or_close_differs'
            WHEN prices[2] <> high_price OR prices[3] <> low_price THEN 'range_differs'
            ELSE 'volume_differs' END AS outcome,
       coalesce(day_count, 0) AS stored_days, open_price AS landed_open, prices[1] AS stored_open,
       high_price AS landed_high, prices[2] AS stored_high, low_price AS landed_low, prices[3] AS stored_low,
       close_price AS landed_close, prices[4] AS stored_close, volume AS landed_volume, stored_volume
FROM landed LEFT JOIN rolled USING (stock_code, bar_kind, period_start)
LEFT JOIN calendar USING (bar_kind, period_start)"""
