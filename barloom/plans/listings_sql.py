"""DuckDB SQL equivalents of the harvest planning jobs."""

from barloom.functions.text_sql import text, trim_whitespace
from barloom.plans.shared_sql import ENTRIES_CTE, TARGET_EXPR

CODE_UNIVERSE = f"""WITH {ENTRIES_CTE}
SELECT market_type, ordinal, stock_code, stock_name, {TARGET_EXPR} AS target
FROM entries LEFT JOIN instruments USING (stock_code)"""

HARVEST_WORK_LIST = f"""WITH {ENTRIES_CTE},
kept AS (
    SELECT entries.*, list_position(['8', '50', '30', '10', '0', '3'], market_type) AS turn
    FROM entries LEFT JOIN instruments USING (stock_code)
    WHERE turn > 0 AND stock_code <> '' AND (market_type <> '8' OR ordinal >= 3)
      AND (market_type <> '3'
           OR (stock_name LIKE '한국G1%' OR stock_name LIKE '한국FP%') AND stock_name LIKE '%KOSPI200%')),
plans AS (
    SELECT 'all' AS plan_name, * FROM kept
    UNION ALL
    SELECT 'traded', * FROM kept
    WHERE stock_code IN (SELECT stock_code FROM executions) OR (SELECT count(stock_code) FROM executions) = 0)
SELECT plan_name, row_number() OVER (PARTITION BY plan_name ORDER BY turn, ordinal) AS work_no,
       market_type, ordinal, stock_code
FROM plans"""

HARVEST_RESTART_LIST = f"""WITH {ENTRIES_CTE},
last_run AS (
    SELECT market_type, {trim_whitespace("stock_code")} AS stock_code, status_code = 0 AND prev_next <> '2' AS closing
    FROM bar_pages WHERE bar_kind = 'day' QUALIFY received_at::DATE = max(received_at::DATE) OVER ()),
progress AS (
    SELECT market_type, ordinal, stock_code, count(closing) > 0 AS attempted,
           coalesce(bool_or(closing), false) AS finished
    FROM entries LEFT JOIN last_run USING (market_type, stock_code) WHERE stock_code <> '' GROUP BY ALL)
SELECT * EXCLUDE (finished) FROM (
    SELECT *, coalesce(max(ordinal) FILTER (finished) OVER (PARTITION BY market_type), 0) + 1 AS resume_at
    FROM progress)
WHERE NOT finished"""

CODE_COVERAGE_AUDIT = f"""WITH {ENTRIES_CTE},
codes AS (
    SELECT stock_code FROM instruments
    UNION SELECT stock_code FROM day_bars
    UNION SELECT stock_code FROM entries),
facts AS (
    SELECT stock_code,
           EXISTS (FROM instruments i WHERE i.stock_code = c.stock_code AND {text("stock_name")} <> '') AS named,
           (SELECT count(DISTINCT market_type)::INT FROM entries e WHERE e.stock_code = c.stock_code)
               AS listed_markets,
           (SELECT count(DISTINCT dt) FROM day_bars b WHERE b.stock_code = c.stock_code) AS stored_days,
           (SELECT max(dt) FROM day_bars b WHERE b.stock_code = c.stock_code) AS last_dt
    FROM codes c WHERE stock_code <> '')
SELECT *, CASE WHEN listed_markets = 0 THEN 'unlisted' WHEN stored_days = 0 THEN 'never_stored'
               WHEN last_dt < (SELECT max(dt) FROM day_bars) THEN 'behind' ELSE 'current' END AS coverage
FROM facts"""
