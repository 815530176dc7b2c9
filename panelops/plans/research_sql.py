"""Reference SQL (DuckDB) for the research inputs, used by the tests."""

from panelops.plans.bars_sql import INGEST_DAILY_BARS_SQL, INGEST_MINUTE_BARS_SQL
from panelops.plans.members_sql import INGEST_INDEX_MEMBERS_SQL, NORMALIZE_MEMBER_CODES_SQL

ATTACH_VWAP_SERIES_SQL = f"""
WITH bars AS (
  SELECT code, '1d' AS frequency, CAST(date AS TIMESTAMP) AS datetime, open, high, low, close, volume, total_turnover
  FROM ({INGEST_DAILY_BARS_SQL}) WHERE kind IN ('CS', 'ETF')
  UNION ALL
  SELECT code, '1m', datetime, open, high, low, close, volume, total_turnover FROM ({INGEST_MINUTE_BARS_SQL}) WHERE kind IN ('CS', 'ETF')),
cm AS (SELECT DISTINCT date, order_book_id, code FROM code_map WHERE kind IN ('CS', 'ETF')),
latest AS (
  SELECT cm.code, v.frequency, v.datetime, v.vwap FROM vwap_feed v
  JOIN cm ON cm.order_book_id = v.order_book_id AND cm.date = CAST(v.datetime AS DATE)
  WHERE cm.date IN (SELECT trade_date FROM trade_days)
  QUALIFY row_number() OVER (PARTITION BY v.order_book_id, v.frequency, v.datetime ORDER BY v.seq DESC) = 1),
s AS (SELECT * FROM latest WHERE vwap IS NOT NULL AND NOT isnan(vwap))
SELECT code, frequency, datetime, open, high, low, close, volume, total_turnover,
       coalesce(s.vwap, CASE WHEN volume <> 0 THEN total_turnover / volume END) AS vwap
FROM bars FULL JOIN s USING (code, frequency, datetime)
"""

DAILY_PRICE_FACTORS_SQL = f"""
WITH b AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS k FROM ({INGEST_DAILY_BARS_SQL}) WHERE kind = 'CS'),
mom AS (
  SELECT x.code, x.k, product(y.open / y.prev_close) - 1 AS v FROM b x JOIN b y ON y.code = x.code AND y.k BETWEEN x.k - 19 AND x.k
  GROUP BY ALL HAVING count(*) FILTER (WHERE y.open > 0 AND y.prev_close > 0) = 20),
co AS (
  SELECT x.code, x.k, corr(y.close, y.volume) AS v FROM b x JOIN b y ON y.code = x.code AND y.k BETWEEN x.k - 10 AND x.k - 1
  GROUP BY ALL
  HAVING count(y.close) = 10 AND count(y.volume) = 10 AND count(DISTINCT y.close) > 1 AND count(DISTINCT y.volume) > 1)
SELECT b.code, b.date, mom.v AS overnight_mom20, co.v AS corr_price_volume_prior10
FROM b LEFT JOIN mom USING (code, k) LEFT JOIN co USING (code, k)
"""


def _as_of(metric: str) -> str:
    return f"""(SELECT order_book_id, date, max({metric}) AS {metric} FROM panel_feed
                WHERE {metric} IS NOT NULL AND NOT isnan({metric}) GROUP BY ALL)"""


POINT_IN_TIME_PANEL_SQL = f"""
WITH u AS (SELECT date, order_book_id, min(code) AS code FROM code_map
           WHERE kind = 'CS' AND date IN (SELECT trade_date FROM trade_days) GROUP BY ALL),
st AS (SELECT DISTINCT m.date, n.order_book_id FROM member_feed m JOIN ({NORMALIZE_MEMBER_CODES_SQL}) n USING (wind_code) WHERE m.set_kind = 'sector')
SELECT u.date, u.order_book_id, u.code, b.close, b.volume, b.code IS NULL AS suspended, st.date IS NOT NULL AS special_treatment,
       te.total_equity, np.net_profit_parent
FROM u
LEFT JOIN ({INGEST_DAILY_BARS_SQL}) b ON b.code = u.code AND b.date = u.date
LEFT JOIN st ON st.date = u.date AND st.order_book_id = u.order_book_id
ASOF LEFT JOIN {_as_of("total_equity")} te ON te.order_book_id = u.order_book_id AND te.date <= u.date
ASOF LEFT JOIN {_as_of("net_profit_parent")} np ON np.order_book_id = u.order_book_id AND np.date <= u.date
"""

METRICS = """total_assets, total_liabilities, total_equity, cash_equivalents, accounts_receivable, inventory, fixed_assets, short_term_loan,
long_term_loan, operating_revenue, operating_cost, gross_profit, selling_expense, admin_expense, rd_expense, financial_expense, operating_profit,
net_profit, net_profit_parent, eps_basic, cfo, cfi, cff, capex"""

VENDOR_DATA_GAPS_SQL = f"""
WITH cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k FROM (SELECT DISTINCT trade_date FROM trade_days)),
got AS (
  SELECT 'bars' AS dataset, order_book_id, CAST(datetime AS DATE) AS date, [prev_close, open, high, low, close, volume, total_turnover, vwap] AS v FROM bar_feed WHERE frequency = '1d'
  UNION ALL SELECT 'vwap', order_book_id, CAST(datetime AS DATE), [vwap] FROM vwap_feed WHERE frequency = '1d'
  UNION ALL SELECT 'statements', order_book_id, date, [{METRICS}] FROM panel_feed),
days AS (SELECT dataset, order_book_id, date, bool_or(len(list_filter(v, lambda x: x IS NOT NULL AND NOT isnan(x))) > 0) AS filled FROM got GROUP BY ALL),
due AS (
  SELECT DISTINCT d.dataset, m.order_book_id, m.date, cal.k FROM code_map m JOIN cal ON cal.trade_date = m.date
  JOIN (VALUES ('bars', 'CS'), ('bars', 'ETF'), ('bars', 'INDX'), ('vwap', 'CS'), ('vwap', 'ETF'), ('statements', 'CS')) d(dataset, kind) ON d.kind = m.kind),
miss AS (
  SELECT due.*, days.date IS NOT NULL AS empty, k - row_number() OVER (PARTITION BY due.dataset, due.order_book_id ORDER BY k) AS run
  FROM due LEFT JOIN days USING (dataset, order_book_id, date) WHERE NOT coalesce(days.filled, false))
SELECT dataset, order_book_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, count(*) FILTER (WHERE empty) AS empty_days
FROM miss GROUP BY dataset, order_book_id, run
"""

FACTOR_RANK_IC_SQL = f"""
WITH cal AS (SELECT trade_date, lead(trade_date, 5) OVER (ORDER BY trade_date) AS later FROM (SELECT DISTINCT trade_date FROM trade_days)),
b AS (SELECT code, date, CASE WHEN close > 0 THEN close END AS close FROM ({INGEST_DAILY_BARS_SQL})),
r AS (SELECT b.code, b.date, round(n.close / b.close - 1, 8) AS y FROM b JOIN cal ON cal.trade_date = b.date JOIN b n ON n.code = b.code AND n.date = cal.later),
f AS (UNPIVOT (SELECT code, date, round(overnight_mom20, 8) AS overnight_mom20, round(corr_price_volume_prior10, 8) AS corr_price_volume_prior10 FROM ({DAILY_PRICE_FACTORS_SQL}))
      ON overnight_mom20, corr_price_volume_prior10 INTO NAME factor VALUE x),
j AS (SELECT f.factor, f.date, f.x, r.y FROM f JOIN r USING (code, date) WHERE r.y IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY factor, date ORDER BY x) + (count(*) OVER (PARTITION BY factor, date, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY factor, date ORDER BY y) + (count(*) OVER (PARTITION BY factor, date, y) - 1) / 2 AS ry FROM j),
c AS (SELECT factor, date, count(*) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(rx, ry), 6) END AS rank_ic FROM k GROUP BY ALL)
SELECT d.date, n.factor, coalesce(c.pairs, 0) AS pairs, c.rank_ic
FROM (SELECT DISTINCT date FROM ({DAILY_PRICE_FACTORS_SQL})) d CROSS JOIN (VALUES ('overnight_mom20'), ('corr_price_volume_prior10')) n(factor)
LEFT JOIN c ON c.date = d.date AND c.factor = n.factor
"""

INDEX_MEMBER_RETURNS_SQL = f"""
WITH r AS (SELECT date, code AS stock_code, close / prev_close - 1 AS r FROM ({INGEST_DAILY_BARS_SQL}) WHERE close > 0 AND prev_close > 0),
m AS (SELECT m.code, m.date, r.r, CASE WHEN r.r IS NOT NULL AND NOT isnan(m.weight) THEN m.weight END AS w
      FROM ({INGEST_INDEX_MEMBERS_SQL}) m LEFT JOIN r USING (date, stock_code))
SELECT code, date, count(*) AS members, count(w) AS priced, coalesce(sum(w), 0) AS priced_weight,
       CASE WHEN sum(w) <> 0 THEN sum(w * r) / sum(w) END AS weighted_return
FROM m GROUP BY code, date
"""
