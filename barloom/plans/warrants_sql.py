"""DuckDB SQL implementations of the warrant jobs."""

from barloom.functions.text_sql import integer, number, real_date, text
from barloom.plans.shared_sql import PRICED_CTE, SERIES_CLOSES_CTE
from barloom.sources.schemas import RANKING_FIELDS, WARRANT_FIELDS

_POLLED_CTE = f"""polled AS (
    SELECT DISTINCT row_id, polled_at, {", ".join(f"{text(name)} AS {name}" for name in WARRANT_FIELDS)}
    FROM warrant_feed)"""

QUOTES_CTE = f"""{_POLLED_CTE},
quotes AS (
    FROM polled WHERE stock_code <> '' QUALIFY row_id = max(row_id) OVER (PARTITION BY polled_at, stock_code))"""

_SORTED_CTE = f"""{QUOTES_CTE},
sortable AS (
    SELECT *, {number("raw")} AS sort_value, if(sort_code IN (3, 4, 7), sort_value, -sort_value) AS sort_key
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS sort_code,
                 unnest([change_rate, net_change, change_rate, net_change, volume, trading_value, days_left]) AS raw
          FROM quotes)
    WHERE sort_value IS NOT NULL)"""

_IDENTITY_COLUMNS = "stock_code, stock_name, issuer, series_no, underlying, right_type"
_QUOTE_COLUMNS = (
    "strike, price, theoretical, change_sign, net_change, change_rate, volume"
)

WARRANT_SCREEN_REPORT = f"""WITH {_POLLED_CTE}
SELECT row_id, polled_at,
       row_number() OVER (
           PARTITION BY polled_at ORDER BY {integer("trading_value")} DESC NULLS LAST, row_id) AS line_no,
       {_IDENTITY_COLUMNS}, left(maturity, 6) AS maturity_month, {_QUOTE_COLUMNS}
FROM polled
WHERE underlying = 'KOSPI200' AND issuer IN ('한국투자증', '미래대우')
  AND maturity_month IN ('202104', '202105', '202106') AND {integer("volume")} > 0"""

WARRANT_MATURITY_REPORT = f"""WITH {_POLLED_CTE}
SELECT row_id, polled_at,
       row_number() OVER (PARTITION BY polled_at ORDER BY {integer("volume")} DESC, row_id) AS line_no,
       {_IDENTITY_COLUMNS}, maturity, {_QUOTE_COLUMNS}
FROM polled WHERE underlying = 'KOSPI200' AND maturity = '20201214' AND {integer("volume")} > 10000"""

WARRANT_RANK_REPORT = f"""
FROM (SELECT DISTINCT row_id, ranking_id, {text("r.rank_no")} AS rank_no, {text("r.stock_code")} AS stock_code,
             {integer("r.trading_value")} AS trading_value,
             concat_ws(',', {", ".join(text(f"r.{name}") for name in RANKING_FIELDS)}) AS line
      FROM warrant_rank_feed r)
WHERE trading_value > 0"""


def _parse_field_sql(name: str) -> str:
    column = f"q.{name}"
    if name in ("price", "ask", "bid"):
        return f"abs({integer(column)})"
    parse = {"bigint": integer, "double": number, "date": real_date}.get(
        WARRANT_FIELDS[name]
    )
    return parse(column) if parse else f"nullif({column}, '')"


TYPED_WARRANT_QUOTES = f"""WITH {QUOTES_CTE}
SELECT polled_at, stock_code, row_id,
       {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in WARRANT_FIELDS if name != "stock_code")},
       {" + ".join(f"(length(q.{name}) > 0 AND {_parse_field_sql(name)} IS NULL)::INT" for name in WARRANT_FIELDS)}
           AS bad_fields
FROM quotes q"""

WARRANT_PARAMETER_SCREENS = f"""WITH {QUOTES_CTE}
SELECT screen_name, polled_at, stock_code, row_id
FROM (SELECT *, unnest(['all', 'index', 'issuer_calls', 'provider_puts', 'narrow']) AS screen_name FROM quotes)
WHERE CASE screen_name
    WHEN 'all' THEN true
    WHEN 'index' THEN underlying = 'KOSPI200'
    WHEN 'issuer_calls' THEN issuer = '한국투자증' AND right_type = '콜'
    WHEN 'provider_puts' THEN '미래대우' IN (lp, lp1, lp2) AND right_type = '풋'
    ELSE issuer = '한국투자증' AND '한국투자증' IN (lp, lp1, lp2) AND underlying = 'KOSPI200' AND right_type = '콜'
END"""

WARRANT_TOP_BY_SORT_ORDER = f"""WITH {_SORTED_CTE}
SELECT polled_at, sort_code,
       row_number() OVER (PARTITION BY polled_at, sort_code ORDER BY sort_key, stock_code)::INT AS place,
       stock_code, sort_value
FROM sortable QUALIFY place <= 20"""

WARRANT_CHANGE_RANKING = f"""WITH {_SORTED_CTE}
SELECT polled_at, sort_code, stock_code, right_type, sort_value,
       row_number() OVER (PARTITION BY polled_at, sort_code ORDER BY sort_key, stock_code) AS rank_no,
       row_number() OVER (
           PARTITION BY polled_at, sort_code, right_type ORDER BY sort_key, stock_code) AS right_rank
FROM sortable WHERE sort_code <= 4 AND ({real_date("last_trade_date")} < polled_at::DATE) IS NOT TRUE"""

WARRANT_PUT_CALL_RATIO = f"""WITH {QUOTES_CTE},
sided AS (
    SELECT *, right_type IN ('콜', 'DC', '조기종료콜') AS is_call, right_type IN ('풋', 'DP', '조기종료풋') AS is_put,
           {integer("volume")} AS traded
    FROM quotes WHERE underlying <> '' AND {real_date("maturity")} IS NOT NULL)
SELECT polled_at, underlying, left(maturity, 6) AS maturity_month,
       count(*) FILTER (is_call) AS calls, count(*) FILTER (is_put) AS puts,
       sum(if(is_call, traded, 0))::BIGINT AS call_volume, sum(if(is_put, traded, 0))::BIGINT AS put_volume,
       put_volume / nullif(call_volume, 0) AS put_call_ratio
FROM sided WHERE (is_call OR is_put) AND traded >= 0 GROUP BY 1, 2, 3"""

WARRANT_ISSUER_LIQUIDITY = f"""WITH {QUOTES_CTE},
issuers AS (
    SELECT polled_at, issuer, count(*) AS issues, count(*) FILTER (traded > 0) AS traded_issues,
           sum(if(traded > 0, traded, 0))::BIGINT AS volume,
           median(200 * (high - low)::DOUBLE / (high + low)) FILTER (low > 0 AND low <= high) AS median_spread
    FROM (SELECT polled_at, issuer, {integer("volume")} AS traded,
                 abs({integer("ask")}) AS high, abs({integer("bid")}) AS low
          FROM quotes)
    GROUP BY ALL)
SELECT * EXCLUDE (median_spread), volume / nullif(sum(volume) OVER (PARTITION BY polled_at), 0) AS volume_share,
       median_spread
FROM issuers"""

_VALUATION_CTES = f"""{QUOTES_CTE}, {SERIES_CLOSES_CTE}, {PRICED_CTE},
names AS (SELECT {text("stock_name")} AS name, min(stock_code) AS stock_code FROM instruments GROUP BY 1),
spots AS (
    SELECT symbol AS name, series_date AS spot_date, level AS spot FROM series_closes
    UNION ALL
    SELECT name, {real_date("dt")} AS bar_date, close_price FROM priced JOIN names USING (stock_code)
    WHERE bar_date IS NOT NULL AND name NOT IN (SELECT symbol FROM series_feed)),
plain AS (
    SELECT *, polled_at::DATE AS poll_date, {number("strike")} AS level, {number("conversion_ratio")} AS ratio
    FROM quotes WHERE right_type IN ('콜', '풋') AND underlying <> '' AND level > 0 AND ratio > 0),
valued AS (FROM plain ASOF JOIN spots ON underlying = name AND poll_date > spot_date)"""

WARRANT_MONEYNESS = f"""WITH {_VALUATION_CTES}
SELECT polled_at, stock_code, spot_date, spot, spot / level AS moneyness,
       ratio * greatest(if(right_type = '콜', spot - level, level - spot), 0) AS intrinsic_value
FROM valued"""

WARRANT_KEY_RATIOS = f"""WITH {_VALUATION_CTES}
SELECT polled_at, stock_code, spot, 100 * pow(spot / level, side) AS parity, spot * ratio / paid AS gearing,
       level + side * paid / ratio AS breakeven, 100 * (breakeven / spot - 1) AS breakeven_rate,
       broker_parity, broker_gearing, broker_breakeven,
       concat_ws(',', if(abs(broker_parity - parity) <= 0.05 * parity, NULL, 'parity'),
                 if(abs(broker_gearing - gearing) <= 0.05 * gearing, NULL, 'gearing'),
                 if(abs(broker_breakeven - breakeven) <= 0.05 * abs(breakeven), NULL, 'breakeven')) AS disputed
FROM (SELECT polled_at, stock_code, spot, level, ratio, abs({integer("price")}) AS paid,
             if(right_type = '콜', 1, -1) AS side, {number("parity")} AS broker_parity,
             {number("gearing")} AS broker_gearing, {number("breakeven")} AS broker_breakeven
      FROM valued)
WHERE paid > 0"""

WARRANT_SCREEN_CHANGES = f"""WITH {QUOTES_CTE},
polls AS (SELECT polled_at, lead(polled_at) OVER (ORDER BY polled_at) AS next_poll FROM warrant_feed GROUP BY 1),
members AS (
    SELECT polled_at, stock_code,
           row_number() OVER (
               PARTITION BY polled_at ORDER BY {number("trading_value")} DESC NULLS LAST, stock_code) AS place
    FROM quotes WHERE underlying = 'KOSPI200' AND {integer("volume")} > 0),
carried AS (
    SELECT next_poll AS polled_at, stock_code, place AS previous_place
    FROM members JOIN polls USING (polled_at) WHERE next_poll IS NOT NULL)
SELECT polled_at, stock_code,
       CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left' ELSE 'stayed' END AS movement,
       place, previous_place
FROM members FULL JOIN carried USING (polled_at, stock_code)"""
