"""Reference SQL (DuckDB dialect) for the panel and feed jobs, used by the tests."""

PANEL_TO_LONG_SQL = """
SELECT date, order_book_id AS code, lower(field) AS field, data FROM (
  UNPIVOT panel_feed ON COLUMNS(* EXCLUDE (order_book_id, date)) INTO NAME field VALUE data)
WHERE data IS NOT NULL AND NOT isnan(data)
"""

_BAL = ["total_assets", "total_liabilities", "total_equity", "cash_equivalents", "accounts_receivable", "inventory", "fixed_assets", "short_term_loan", "long_term_loan"]
_INC = ["operating_revenue", "operating_cost", "gross_profit", "selling_expense", "admin_expense", "rd_expense", "financial_expense", "operating_profit", "net_profit", "net_profit_parent", "eps_basic"]
_CF = ["cfo", "cfi", "cff", "capex"]


def _panel(name: str, cols: list[str]) -> str:
    keys = ", ".join(f"'{c}'" for c in cols)
    vals = ", ".join(cols)
    nonnull = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    return f"SELECT '{name}' AS panel, code, date, MAP([{keys}], [{vals}]) AS \"values\" FROM rows WHERE {nonnull}"


def _nn(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


INGEST_METRIC_PANELS_SQL = (
    """
WITH cm AS (SELECT date, order_book_id, min(code) AS code FROM code_map GROUP BY ALL),
rows AS (SELECT DISTINCT cm.code, p.date, """
    + ", ".join(_nn(c) for c in _BAL + _INC + _CF)
    + """
  FROM panel_feed p JOIN cm ON cm.date = p.date AND cm.order_book_id = p.order_book_id
  WHERE p.date IN (SELECT trade_date FROM trade_days))
"""
    + " UNION ALL ".join([_panel("balance", _BAL), _panel("income", _INC), _panel("cashflow", _CF)])
)

CLASSIFIED_CTE = """
cal AS (SELECT DISTINCT trade_date FROM trade_days),
b AS (SELECT * FROM feed_batches WHERE rule = 'wsd_px_adj'),
s AS (
  SELECT b.*, greatest(
    (SELECT trade_date FROM cal WHERE trade_date < b.request_date ORDER BY trade_date DESC LIMIT 1 OFFSET 2),
    (SELECT min(date) FROM code_map WHERE code = b.symbol)) AS start
  FROM b),
c AS (
  SELECT *, start IS NULL OR len(list_filter(Times, lambda t: t >= start)) > 0 AS fresh FROM s),
classified AS (
  SELECT *,
    CASE WHEN NOT fresh THEN NULL
         WHEN ErrorCode <> 0 THEN CAST(ErrorCode AS VARCHAR)
         WHEN len(Data) = 0 THEN 'NONE!'
         WHEN len(Codes) <> 1 OR len(Data) <> len(Fields)
              OR len(list_filter(Data, lambda a: a IS NULL OR len(a) <> len(Times))) > 0 THEN '0' END AS error_code
  FROM c)
"""

INDICATOR_FEED_FAILURES_SQL = (
    "WITH " + CLASSIFIED_CTE + "SELECT seq, rule, symbol, request_date, error_code FROM classified WHERE fresh AND error_code IS NOT NULL"
)

INGEST_INDICATORS_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + """,
g AS (SELECT seq, Codes[1] AS code, Fields, Times, Data FROM classified WHERE fresh AND error_code IS NULL),
f AS (SELECT seq, code, Times, Data, unnest(Fields) AS field, unnest(range(1, len(Fields) + 1)) AS fi FROM g),
t AS (SELECT seq, code, field, Data[fi] AS arr, unnest(Times) AS date, unnest(range(1, len(Times) + 1)) AS ti FROM f),
v AS (SELECT date, code, CASE field WHEN 'CLOSE_ADJ' THEN 'close_adj' WHEN 'TURN' THEN 'turn_rate' ELSE field END AS field,
             arr[ti] AS data, seq FROM t)
SELECT date, code, field, data FROM v
WHERE data IS NOT NULL AND NOT isnan(data) AND date IN (SELECT trade_date FROM cal)
QUALIFY row_number() OVER (PARTITION BY date, code, field ORDER BY seq DESC) = 1
"""
)

INGEST_WIDE_INDICATORS_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + """,
g AS (SELECT seq, Codes[1] AS code, Times, Data[list_position(Fields, 'CLOSE_ADJ')] AS a, Data[list_position(Fields, 'TURN')] AS b
      FROM classified WHERE fresh AND error_code IS NULL),
t AS (SELECT seq, code, a, b, unnest(Times) AS date, unnest(range(1, len(Times) + 1)) AS i FROM g)
SELECT code, date, CASE WHEN NOT isnan(a[i]) THEN a[i] END AS close_adj, CASE WHEN NOT isnan(b[i]) THEN b[i] END AS turn_rate
FROM t WHERE date IN (SELECT trade_date FROM cal)
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC, i DESC) = 1
"""
)

INGEST_CROSS_SECTIONS_SQL = """
WITH b AS (SELECT * FROM feed_batches
           WHERE rule = 'ah_premium' AND ErrorCode = 0 AND len(Times) = 1 AND len(Data) = 1 AND len(Data[1]) = len(Codes)),
v AS (SELECT seq, Times[1] AS date, unnest(Codes) AS code, unnest(Data[1]) AS value FROM b)
SELECT code, date, value AS ah_premium_rate FROM v
WHERE value IS NOT NULL AND NOT isnan(value) AND date IN (SELECT trade_date FROM trade_days)
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) = 1
"""
