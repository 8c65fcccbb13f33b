"""DuckDB SQL for the order notice jobs."""

from barloom.functions.text_sql import integer, null_if_blank, text
from barloom.plans.shared_sql import TRADES_CTE

# Recursive CTE that replays each position's notices in event order.
REPLAYED_CTE = f"""notices AS (
    SELECT event_id, account_id, stock_code, ts, order_no, abs({integer("price")}) AS price,
           {text("side")} AS side, {text("unfilled")} = '0' AS done,
           row_number() OVER (PARTITION BY account_id, stock_code ORDER BY event_id) AS step
    FROM (SELECT DISTINCT * FROM executions)
    WHERE event_kind = '0' AND stock_code NOT IN ('', '0') AND {text("unfilled")} <> ''),
replayed AS (
    SELECT account_id, stock_code, 0::BIGINT AS step, NULL::BIGINT AS event_id, NULL::VARCHAR AS event_class,
           false AS held, false AS filling, NULL::BIGINT AS opened_by
    FROM notices WHERE step = 1
    UNION ALL
    SELECT n.account_id, n.stock_code, n.step, n.event_id,
           CASE WHEN NOT held THEN if(done, 'new_full', 'new_partial')
                WHEN side = '+매수' AND filling THEN if(done, 'buy_finished', 'keep_buying')
                WHEN side = '+매수' THEN 'rebuy'
                WHEN side = '-매도' THEN if(done, 'sold_out', 'partly_sold')
                ELSE 'ignored' END,
           NOT (held AND done AND side = '-매도'),
           if(held, filling AND NOT (done AND side = '+매수'), NOT done),
           if(held, opened_by, n.event_id)
    FROM replayed r
    JOIN notices n ON n.account_id = r.account_id AND n.stock_code = r.stock_code AND n.step = r.step + 1)"""

EXECUTION_CLASSES = f"""WITH RECURSIVE {REPLAYED_CTE}
SELECT event_id, e.account_id, e.stock_code,
       CASE WHEN event_kind = '1' THEN 'balance' WHEN event_kind <> '0' THEN 'ignored'
            WHEN coalesce(e.stock_code, '') IN ('', '0') THEN 'bad_code'
            ELSE coalesce(event_class, 'blank_quantity') END AS event_class
FROM (SELECT DISTINCT * FROM executions) e LEFT JOIN replayed USING (event_id)"""

EXECUTION_HOLDINGS = f"""WITH RECURSIVE {REPLAYED_CTE},
ends AS (FROM replayed WHERE step > 0 QUALIFY step = max(step) OVER (PARTITION BY opened_by))
SELECT opened_by, e.account_id, e.stock_code, o.order_no, o.ts AS opened_at, o.price AS open_price, filling,
       c.ts AS closed_at, c.price AS close_price
FROM ends e JOIN notices o ON o.event_id = opened_by
LEFT JOIN notices c ON c.event_id = CASE WHEN NOT held THEN e.event_id END"""

HOLDING_RETURNS = f"""WITH {TRADES_CTE},
last_trades AS (SELECT stock_code, last(price ORDER BY ts, tick_id) AS last_price FROM trades GROUP BY 1)
SELECT opened_by, account_id, stock_code, bought, closed_at IS NOT NULL AS realised, open_price,
       if(realised, close_price, last_price) AS exit_price,
       if(bought, 100 * (nullif(exit_price, 0) / nullif(open_price, 0) - 1), NULL) AS return_rate
FROM ({EXECUTION_HOLDINGS}) LEFT JOIN last_trades USING (stock_code)
JOIN (SELECT DISTINCT event_id AS opened_by, {text("side")} = '+매수' AS bought FROM executions) USING (opened_by)"""

RESOLVE_EXECUTION_CODES = f"""
SELECT event_id, count(i.stock_code) AS candidates,
       CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
       CASE WHEN candidates = 1 THEN min(i.stock_code) END AS resolved_code
FROM (SELECT DISTINCT * FROM executions WHERE coalesce(stock_code, '') IN ('', '0')) e
LEFT JOIN instruments i ON {null_if_blank("e.stock_name")} = {null_if_blank("i.stock_name")}
GROUP BY event_id"""

ORDER_FILL_SUMMARY = f"""
SELECT account_id, order_no, first(side ORDER BY event_id) FILTER (side <> '') AS side, count(*) AS notices,
       min(ts) AS first_ts, last(quantity ORDER BY event_id) FILTER (quantity IS NOT NULL) AS unfilled,
       min(ts) FILTER (done) AS finished_ts, date_sub('second', first_ts, finished_ts) AS seconds_to_finish
FROM (SELECT DISTINCT event_id, account_id, ts, {text("order_no")} AS order_no, {text("side")} AS side,
             {integer("unfilled")} AS quantity, {text("unfilled")} = '0' AS done
      FROM executions WHERE event_kind = '0')
WHERE order_no <> '' GROUP BY account_id, order_no"""

EXECUTION_SLIPPAGE = f"""WITH {TRADES_CTE},
fills AS (
    SELECT DISTINCT event_id, account_id, stock_code, ts, ts::DATE AS fill_date,
           abs({integer("price")}) AS fill_price,
           CASE {text("side")} WHEN '+매수' THEN 1 WHEN '-매도' THEN -1 END AS direction
    FROM executions
    WHERE event_kind = '0' AND stock_code NOT IN ('', '0') AND fill_price > 0 AND direction IS NOT NULL),
market AS (FROM trades QUALIFY tick_id = max(tick_id) OVER (PARTITION BY stock_code, ts))
SELECT event_id, account_id, f.stock_code, fill_price, tick_id, price AS market_price,
       10000 * (direction * (fill_price - price))::DOUBLE / price AS slippage_bps
FROM fills f ASOF LEFT JOIN market m ON f.stock_code = m.stock_code AND fill_date = trade_date AND f.ts >= m.ts"""
