"""Reference SQL (DuckDB dialect) for the membership jobs, used by the tests."""

STRIP = "' \t\n\r\x0b\x0c'"

INGEST_INDEX_MEMBERS_SQL = f"""
SELECT DISTINCT code, date, stock_code, weight FROM (
  SELECT DISTINCT set_id AS code, date, sec_name, wind_code, weight,
         CASE WHEN strpos(trim(wind_code, {STRIP}), '.') > 0
              THEN regexp_extract(trim(wind_code, {STRIP}), '^(.*\\.)[^.]*$', 1)
                   || upper(regexp_extract(trim(wind_code, {STRIP}), '\\.([^.]*)$', 1))
              ELSE trim(wind_code, {STRIP}) END AS stock_code
  FROM member_feed WHERE set_kind = 'index' AND date IN (SELECT trade_date FROM trade_days))
"""

INDEX_MEMBER_COMPLETENESS_SQL = """
WITH r AS (SELECT DISTINCT set_kind, set_id, date, wind_code, sec_name, weight FROM member_feed WHERE set_kind = 'index'),
exp AS (SELECT DISTINCT set_id FROM r),
days AS (SELECT DISTINCT trade_date AS date FROM trade_days
         WHERE trade_date BETWEEN (SELECT min(date) FROM r) AND (SELECT max(date) FROM r)),
per AS (SELECT date, set_id, count(*) AS n FROM r GROUP BY ALL)
SELECT d.date,
       coalesce((SELECT sum(n) FROM per WHERE per.date = d.date), 0)::BIGINT AS n_rows,
       (SELECT count(*) FROM per WHERE per.date = d.date) AS n_present,
       coalesce((SELECT list(set_id ORDER BY set_id) FROM exp
                 WHERE set_id NOT IN (SELECT set_id FROM per WHERE per.date = d.date)), []) AS missing
FROM days d
"""

NORMALIZE_MEMBER_CODES_SQL = f"""
SELECT wind_code,
       CASE WHEN strpos(wind_code, '.') > 0 THEN trim(regexp_extract(wind_code, '^(.*)\\.[^.]*$', 1), {STRIP}) END AS instrument_id,
       CASE WHEN strpos(wind_code, '.') > 0 THEN upper(trim(regexp_extract(wind_code, '\\.([^.]*)$', 1), {STRIP})) END AS exchange_id,
       strpos(wind_code, '.') > 0 AS valid,
       CASE upper(trim(regexp_extract(wind_code, '\\.([^.]*)$', 1), {STRIP}))
            WHEN 'SH' THEN trim(regexp_extract(wind_code, '^(.*)\\.[^.]*$', 1), {STRIP}) || '.XSHG'
            WHEN 'SZ' THEN trim(regexp_extract(wind_code, '^(.*)\\.[^.]*$', 1), {STRIP}) || '.XSHE' END AS order_book_id
FROM (SELECT DISTINCT wind_code FROM member_feed)
"""

FLAG_LISTS_CTE = f"""
fl AS (
  SELECT date, trim(regexp_extract(wind_code, '^(.*)\\.[^.]*$', 1), {STRIP}) AS instrument_id,
         upper(trim(regexp_extract(wind_code, '\\.([^.]*)$', 1), {STRIP})) AS exchange_id, seq
  FROM member_feed
  WHERE set_kind = 'sector' AND set_id IN ('sector_st', 'sector_star_st') AND strpos(wind_code, '.') > 0),
lists AS (SELECT DISTINCT date, exchange_id, instrument_id FROM fl),
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM member_feed))
"""

FLAG_LIST_DIFF_SQL = (
    "WITH "
    + FLAG_LISTS_CTE
    + """
SELECT d.date, l.exchange_id, l.instrument_id, 'insert' AS action
FROM dates d JOIN lists l ON l.date = d.date
WHERE d.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM lists p WHERE p.date = d.prev AND p.exchange_id = l.exchange_id AND p.instrument_id = l.instrument_id)
UNION ALL
SELECT d.date, p.exchange_id, p.instrument_id, 'delete'
FROM dates d JOIN lists p ON p.date = d.prev
WHERE NOT EXISTS (
  SELECT 1 FROM lists l WHERE l.date = d.date AND l.exchange_id = p.exchange_id AND l.instrument_id = p.instrument_id)
"""
)

DELETE_GUARD_SQL = (
    "WITH "
    + FLAG_LISTS_CTE
    + """,
x AS (
  SELECT d.date,
         (SELECT count(*) FROM lists p WHERE p.date = d.prev) AS n_current,
         (SELECT count(*) FROM lists p WHERE p.date = d.prev AND NOT EXISTS (
            SELECT 1 FROM lists l WHERE l.date = d.date AND l.exchange_id = p.exchange_id AND l.instrument_id = p.instrument_id)) AS n_deletes
  FROM dates d WHERE d.prev IS NOT NULL)
SELECT date, n_current, n_deletes,
       CASE WHEN n_current > 0 THEN n_deletes / n_current ELSE 0.0 END AS ratio,
       n_deletes > 100 OR (CASE WHEN n_current > 0 THEN n_deletes / n_current ELSE 0.0 END) > 0.2 AS blocked
FROM x
"""
)

REFRESH_REFUSALS_SQL = f"""
SELECT date, n_current, n_deletes,
       CASE WHEN date NOT IN (DATE '2024-06-28', DATE '2024-06-27') THEN 'past_day' WHEN blocked THEN 'large_delete' END AS reason
FROM ({DELETE_GUARD_SQL})
"""

CODE_STYLES_SQL = """
SELECT order_book_id, short,
       array_to_string(list_reverse(string_split(short, '.')), '.') AS exchange_first,
       regexp_replace(order_book_id, '\\.[^.]*$', '') AS bare
FROM (SELECT DISTINCT order_book_id, regexp_replace(regexp_replace(order_book_id, '\\.XSHG$', '.SH'), '\\.XSHE$', '.SZ') AS short
      FROM code_map WHERE order_book_id IS NOT NULL)
"""
