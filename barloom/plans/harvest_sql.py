"""DuckDB SQL that reproduces the tables written by the harvest jobs."""

from barloom.functions.text_sql import integer, cast_if_matches, text
from barloom.plans.shared_sql import (
    VALID_BAR_PREDICATE,
    VALID_MINUTE_BAR_PREDICATE,
    ENTRIES_CTE,
    TARGET_EXPR,
    TYPED_BARS_CTE,
)
from barloom.sources.schemas import SNAPSHOT_FIELDS

_PRICES = "open_price, high_price, low_price, close_price"


def _build_load_ctes(
    bar_kinds: str,
    cap: int = 0,
    warrant_pattern: str = "",
    valid_predicate: str = VALID_BAR_PREDICATE,
) -> str:
    warrant_predicate = f"regexp_matches(stock_name, '^({warrant_pattern})') AND contains(stock_name, 'KOSPI200')"
    return f"""{ENTRIES_CTE}, {TYPED_BARS_CTE},
named AS (
    SELECT b.*, coalesce(i.stock_name, '') AS stock_name, {TARGET_EXPR} AS target
    FROM typed_bars b LEFT JOIN instruments i USING (stock_code)
    WHERE bar_kind IN ({bar_kinds}) AND stock_code <> ''
      AND EXISTS (FROM entries e WHERE e.market_type = b.market_type AND e.stock_code = b.stock_code)),
requested AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page_id, bar_no) AS arrival
    FROM named WHERE market_type <> '3' OR {warrant_predicate if warrant_pattern else "true"}),
loaded AS (
    SELECT * FROM requested WHERE {f"arrival <= {cap}" if cap else "true"} AND {valid_predicate}
    QUALIFY row_number() OVER (
        PARTITION BY bar_kind, target, stock_code, moment ORDER BY page_id DESC, bar_no DESC) = 1)"""


def _build_full_history_sql(period: str) -> str:
    return f"""WITH {_build_load_ctes(repr(period))}
SELECT target, stock_code, stock_name, market_type,
       row_number() OVER (PARTITION BY market_type, stock_code ORDER BY moment DESC)::INT AS {period}_num,
       moment AS dt, volume, trading_value, {_PRICES}
FROM loaded"""


HARVEST_DAY_BARS = f"""WITH {_build_load_ctes("'day'", 60, "한국G1|한국FP")},
fresh AS (
    SELECT target, stock_code, stock_name, market_type, moment AS dt, volume, trading_value, {_PRICES}
    FROM loaded),
kept AS (
    FROM (SELECT DISTINCT {TARGET_EXPR} AS target, * EXCLUDE (day_num) FROM day_bars)
    ANTI JOIN fresh USING (target, stock_code, dt))
SELECT target, stock_code, stock_name, market_type,
       row_number() OVER (PARTITION BY market_type, stock_code ORDER BY dt DESC)::INT AS day_num,
       dt, volume, trading_value, {_PRICES}
FROM (FROM fresh UNION ALL BY NAME FROM kept)"""

HARVEST_MINUTE_BARS = f"""
WITH {_build_load_ctes("'min5', 'min30'", 78, "한국G166|한국G188|한국G194", VALID_MINUTE_BAR_PREDICATE)}
SELECT substr(bar_kind, 4)::INT AS bar_minutes, target, stock_code, stock_name, market_type,
       row_number() OVER (PARTITION BY bar_kind, market_type, stock_code ORDER BY moment DESC)::INT AS min_num,
       moment AS conclusion_time, volume, {_PRICES}
FROM loaded"""

HARVEST_WEEK_BARS = _build_full_history_sql("week")
HARVEST_MONTH_BARS = _build_full_history_sql("month")


def _snapshot_field_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        return text(name)
    if name == "standard_price":
        return integer(name)
    number_pattern = "[0-9]{1,18}" + (r"(\.[0-9]+)?" if data_type == "double" else "")
    unsigned_expr = cast_if_matches(
        f"ltrim(ltrim({text(name)}, '+'), '-')", number_pattern, data_type
    )
    return f"CASE WHEN {text(name)} = '' THEN 0 ELSE {unsigned_expr} END"


HARVEST_SNAPSHOTS = f"""
SELECT * EXCLUDE (row_id) FROM (
    SELECT row_id, {", ".join(f"{_snapshot_field_sql(*field)} AS {field[0]}" for field in SNAPSHOT_FIELDS.items())},
           market_type, strftime(received_at, '%Y%m%d') AS dt
    FROM snapshot_feed)
WHERE stock_code <> '' AND COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY row_id DESC) = 1"""

WAREHOUSE_CONTENTS = f"""
SELECT table_name, count(*) AS row_count, count(DISTINCT stock_code) AS code_count, max(dt) AS newest
FROM (SELECT 'stock_day_' || target AS table_name, stock_code, dt FROM ({HARVEST_DAY_BARS})
      UNION ALL SELECT 'stock_' || bar_minutes || 'min_' || target, stock_code, conclusion_time
                FROM ({HARVEST_MINUTE_BARS})
      UNION ALL SELECT 'stock_week_' || target, stock_code, dt FROM ({HARVEST_WEEK_BARS})
      UNION ALL SELECT 'stock_month_' || target, stock_code, dt FROM ({HARVEST_MONTH_BARS})
      UNION ALL SELECT 'stock_base_info', stock_code, dt FROM ({HARVEST_SNAPSHOTS}))
GROUP BY table_name"""
