"""DuckDB SQL equivalents of the market and theme analytics jobs."""

from barloom.functions.text_sql import integer, number, real_date, text, trim_whitespace
from barloom.plans.shared_sql import COMPARED_CTE, PRICED_CTE, SERIES_CLOSES_CTE

_DATED_CTE = f"dated AS (FROM (SELECT *, {real_date('dt')} AS bar_date FROM priced) WHERE bar_date IS NOT NULL)"

_MEMBERS_CTE = """members AS (
    SELECT DISTINCT * FROM (SELECT stock_code, unnest(themes) AS theme FROM instruments) WHERE theme IS NOT NULL)"""

STACK_FX_AND_INDEX = """
SELECT DISTINCT symbol, series_date, open_price, high_price, low_price, close_price,
       CASE WHEN symbol = 'KS11' THEN volume END AS volume
FROM series_feed WHERE symbol IN ('USD/KRW', 'KS11') AND series_date >= DATE '2021-01-01'"""

CLOSES_IN_DOLLARS = f"""WITH {PRICED_CTE}, {_DATED_CTE}, {SERIES_CLOSES_CTE}
SELECT stock_code, dt, series_date AS rate_date, level AS rate, close_price / level AS close_usd,
       trading_value::DOUBLE * 1000000 / level AS value_usd
FROM dated ASOF LEFT JOIN (FROM series_closes WHERE symbol = 'USD/KRW') ON bar_date >= series_date"""

INDEX_BETA = f"""WITH {PRICED_CTE}, {_DATED_CTE}, {SERIES_CLOSES_CTE},
observed AS (
    SELECT stock_code, close_price / lag(close_price) OVER days - 1 AS y, level / lag(level) OVER days - 1 AS x
    FROM dated JOIN series_closes ON symbol = 'KS11' AND series_date = bar_date
    WINDOW days AS (PARTITION BY stock_code ORDER BY dt))
SELECT stock_code, count(*) AS observations, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM observed WHERE y IS NOT NULL GROUP BY stock_code HAVING count(*) >= 30 AND min(x) < max(x)"""

MARKET_BREADTH = f"""WITH {COMPARED_CTE}
SELECT *, (sum(rising - falling) OVER (PARTITION BY market_type ORDER BY dt))::BIGINT AS advance_line
FROM (SELECT market_type, dt, count(*) FILTER (close_price > prev_close) AS rising,
             count(*) FILTER (close_price < prev_close) AS falling,
             count(*) FILTER (close_price = prev_close) AS flat,
             sum(if(close_price > prev_close, volume, 0))::BIGINT AS rising_volume,
             sum(if(close_price < prev_close, volume, 0))::BIGINT AS falling_volume
      FROM compared WHERE bar_no > 1 GROUP BY ALL)"""

TOP_MOVERS = f"""WITH {COMPARED_CTE},
moves AS (
    SELECT *, 100 * (close_price - prev_close)::DOUBLE / prev_close AS change_rate,
           if(close_price > prev_close, 'rise', 'fall') AS list_name
    FROM compared WHERE volume > 0 AND close_price <> prev_close)
SELECT market_type, dt, list_name,
       row_number() OVER (
           PARTITION BY market_type, dt, list_name ORDER BY abs(change_rate) DESC, stock_code)::INT AS place,
       stock_code, close_price, change_rate
FROM moves QUALIFY place <= 10"""

CAP_WEIGHTED_INDEX = f"""WITH {PRICED_CTE}, {_DATED_CTE},
counts AS (
    SELECT {trim_whitespace("stock_code")} AS code, received_at, row_id, {integer("listed_stock")} AS shares
    FROM snapshot_feed),
bars AS (SELECT *, lag(close_price) OVER (PARTITION BY stock_code ORDER BY dt) AS prev_close FROM dated),
weighted AS (
    SELECT stock_code, market_type, dt, close_price, prev_close,
           last(shares ORDER BY received_at, row_id)::DOUBLE AS shares
    FROM bars JOIN counts ON code = stock_code AND received_at::DATE < bar_date AND shares > 0
    WHERE prev_close IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(growth) OVER (PARTITION BY market_type ORDER BY dt) AS index_level
FROM (SELECT market_type, dt, count(*) AS members, sum(shares * close_price) AS market_value,
             market_value / sum(shares * prev_close) AS growth
      FROM weighted GROUP BY market_type, dt)"""

VALUATION_RANKS = f"""
WITH latest AS (
    SELECT {text("stock_code")} AS code, market_type, {number("price_earnings_ratio")} AS per,
           {number("price_on_book_value_ratio")} AS pbr, {number("return_on_equity")} AS roe
    FROM snapshot_feed QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id DESC) = 1),
ranked AS (
    SELECT code AS stock_code, market_type, per, pbr, roe,
           rank() OVER (PARTITION BY market_type ORDER BY per) AS per_rank,
           rank() OVER (PARTITION BY market_type ORDER BY pbr) AS pbr_rank,
           rank() OVER (PARTITION BY market_type ORDER BY roe DESC) AS roe_rank
    FROM latest WHERE code <> '' AND per > 0 AND pbr > 0 AND roe IS NOT NULL)
SELECT *, rank() OVER (PARTITION BY market_type ORDER BY per_rank + pbr_rank + roe_rank) AS overall_rank
FROM ranked"""

SNAPSHOT_CHANGE_HISTORY = f"""
WITH tracked AS (
    SELECT DISTINCT row_id, received_at, {text("stock_code")} AS code,
           [{integer("listed_stock")}, {integer("earnings_per_share")}, {integer("net_profit")}] AS figures
    FROM snapshot_feed),
marked AS (
    SELECT *, figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY code ORDER BY row_id) AS starts
    FROM tracked WHERE code <> ''),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY code ORDER BY row_id))::INT AS version_no FROM marked)
SELECT code AS stock_code, version_no, figures[1] AS listed_stock, figures[2] AS earnings_per_share,
       figures[3] AS net_profit, arg_min(received_at, row_id) AS valid_from,
       lead(valid_from) OVER (PARTITION BY code ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY code, version_no, figures"""

THEME_DAILY_STATS = f"""WITH {COMPARED_CTE}, {_MEMBERS_CTE}
SELECT theme, dt, count(*) AS totcnt, count(*) FILTER (close_price > prev_close) AS upcnt,
       count(*) FILTER (close_price < prev_close) AS dncnt, 100 * upcnt / totcnt AS uprate,
       CASE WHEN sum(prev_volume) > 0 THEN 100 * sum(volume) / sum(prev_volume) END AS volume_ratio
FROM compared JOIN members USING (stock_code) WHERE bar_no > 1 GROUP BY theme, dt"""

THEME_PAIR_CORRELATIONS = f"""WITH {COMPARED_CTE}, {_MEMBERS_CTE},
pairs AS (
    SELECT DISTINCT a.stock_code AS code_a, b.stock_code AS code_b
    FROM members a JOIN members b ON a.theme = b.theme AND a.stock_code < b.stock_code)
SELECT code_a, code_b, count(*) AS common_days,
       CASE WHEN min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)
            THEN corr(a.day_return, b.day_return) END AS correlation
FROM pairs JOIN compared a ON a.stock_code = code_a JOIN compared b ON b.stock_code = code_b AND b.dt = a.dt
WHERE a.bar_no > 1 AND b.bar_no > 1 GROUP BY code_a, code_b HAVING count(*) >= 30"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (FROM ({THEME_PAIR_CORRELATIONS}) WHERE correlation >= 0.6),
edges AS (SELECT code_a AS here, code_b AS there FROM links UNION ALL SELECT code_b, code_a FROM links),
reached AS (
    SELECT stock_code, stock_code AS other FROM instruments
    UNION SELECT stock_code, there FROM reached JOIN edges ON here = other)
SELECT stock_code, min(other) AS group_code, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY stock_code"""
