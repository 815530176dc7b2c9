"""Reference SQL (DuckDB dialect) for the bar jobs, used by the tests."""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


DAILY_VALUES = ["prev_close", "open", "high", "low", "close", "volume", "total_turnover", "vwap"]
MINUTE_VALUES = ["open", "high", "low", "close", "volume", "total_turnover", "vwap"]


def _clean(freq: str, values: list[str], key: str) -> str:
    all_null = " AND ".join(f"{v} IS NULL" for v in values)
    return f"""
cm AS (SELECT date, order_book_id, min(code) AS code, min(kind) AS kind FROM code_map GROUP BY ALL),
b AS (SELECT f.*, CAST(f.datetime AS DATE) AS d FROM bar_feed f
      WHERE f.frequency = '{freq}' AND CAST(f.datetime AS DATE) IN (SELECT trade_date FROM trade_days)),
j AS (SELECT b.*, cm.code, cm.kind FROM b JOIN cm ON cm.date = b.d AND cm.order_book_id = b.order_book_id),
l AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY order_book_id, {key} ORDER BY seq DESC) = 1),
n AS (SELECT code, d, datetime, kind, {", ".join(_nn(v) for v in values)} FROM l),
clean AS (SELECT * FROM n WHERE NOT ({all_null}))
"""


CLEAN_DAILY_CTE = _clean("1d", DAILY_VALUES, "d")
CLEAN_MINUTE_CTE = _clean("1m", MINUTE_VALUES, "datetime")

INGEST_DAILY_BARS_SQL = (
    "WITH "
    + CLEAN_DAILY_CTE
    + """SELECT code, d AS date, kind, prev_close, open, high, low, close, volume, total_turnover,
       CASE WHEN kind = 'INDX' THEN NULL ELSE vwap END AS vwap FROM clean"""
)

INGEST_MINUTE_BARS_SQL = (
    "WITH " + CLEAN_MINUTE_CTE + "SELECT code, datetime, kind, open, high, low, close, volume, total_turnover, vwap FROM clean"
)

READ_STAGED_DAYS_SQL = "SELECT * FROM (" + INGEST_DAILY_BARS_SQL + ") WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

WEEKLY_BARS_SQL = (
    "WITH "
    + CLEAN_DAILY_CTE
    + """,
wk AS (SELECT date_trunc('week', trade_date) AS w, max(trade_date) AS label FROM trade_days GROUP BY 1)
SELECT code, wk.label AS date,
       arg_min(open, d) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, d) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(total_turnover) AS total_turnover
FROM clean JOIN wk ON wk.w = date_trunc('week', clean.d)
GROUP BY code, wk.label
"""
)

RESAMPLE_MINUTE_BARS_SQL = (
    "WITH "
    + CLEAN_MINUTE_CTE
    + """,
t AS (SELECT *, hour(datetime) * 60 + minute(datetime) AS tm FROM clean),
k AS (SELECT t.*, s.k, CASE WHEN tm <= 690 THEN 570 ELSE 780 END AS o FROM t, (VALUES (5), (15), (30), (60)) s(k)),
e AS (SELECT *, CAST(date_trunc('day', datetime) AS TIMESTAMP)
                + to_minutes(CAST(o + k * ceil(greatest(tm - o, 0.000001) / k) AS BIGINT)) AS bucket FROM k)
SELECT code, CAST(k AS VARCHAR) || 'm' AS frequency, bucket AS datetime,
       arg_min(open, datetime) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(total_turnover) AS total_turnover
FROM e GROUP BY code, k, bucket
"""
)

DAILY_VWAP_FROM_MINUTES_SQL = (
    "WITH "
    + CLEAN_MINUTE_CTE
    + """
SELECT code, d AS date, sum(volume) AS volume, sum(total_turnover) AS total_turnover,
       CASE WHEN sum(volume) <> 0 THEN sum(total_turnover) / sum(volume) END AS vwap
FROM clean GROUP BY code, d
"""
)

DUPLICATE_BAR_KEYS_SQL = """
SELECT f.*, c.n FROM bar_feed f JOIN (
  SELECT order_book_id, frequency, datetime, count(*) AS n FROM bar_feed GROUP BY ALL HAVING count(*) > 1) c
ON f.order_book_id IS NOT DISTINCT FROM c.order_book_id AND f.frequency IS NOT DISTINCT FROM c.frequency
   AND f.datetime IS NOT DISTINCT FROM c.datetime
"""

SCAN_DAY_SQL = """
SELECT * FROM bar_feed
WHERE datetime >= TIMESTAMP '2024-03-15 00:00:00' AND datetime < TIMESTAMP '2024-03-16 00:00:00' AND frequency = '1d'
"""

SCAN_PANEL_SQL = """
SELECT order_book_id, date, total_assets, net_profit FROM panel_feed
WHERE suffix(order_book_id, '.XSHG') AND date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""
