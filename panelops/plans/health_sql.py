"""Reference SQL (DuckDB dialect) for the health jobs, written independently of the
Spark plans as self-joins instead of windows.  Tests run it over the same tables and
compare results."""

MONITOR_SETTINGS_CTE = """
m AS (
  SELECT monitor_id, group_id, enabled,
         coalesce(anomaly_check_enabled, false) AS check_enabled,
         CASE lower(trim(coalesce(frequency, '')))
              WHEN 'weekly' THEN 'weekly' WHEN '1w' THEN 'weekly'
              WHEN 'monthly' THEN 'monthly' WHEN '1m' THEN 'monthly'
              ELSE 'daily' END AS freq,
         CASE WHEN anomaly_window_size > 0 THEN anomaly_window_size ELSE 20 END AS win,
         CASE WHEN anomaly_min_samples > 0 THEN anomaly_min_samples ELSE 5 END AS min_s,
         CAST(anomaly_threshold_pct AS DOUBLE) AS pct
  FROM monitors)
"""

BASELINES_CTE = """
s AS (SELECT DISTINCT monitor_id, date, row_count, status FROM row_snapshots),
prior AS (
  SELECT s.monitor_id, s.date, p.row_count AS c,
         row_number() OVER (PARTITION BY s.monitor_id, s.date ORDER BY p.date DESC) AS k
  FROM s JOIN s AS p
    ON p.monitor_id = s.monitor_id AND p.date < s.date AND p.status = 'success' AND p.row_count > 0),
picked AS (
  SELECT prior.monitor_id, prior.date, count(*) AS n, list(c ORDER BY c) AS arr
  FROM prior JOIN m USING (monitor_id) WHERE k <= m.win GROUP BY prior.monitor_id, prior.date),
b AS (
  SELECT s.monitor_id, s.date, s.row_count, s.status, m.*  EXCLUDE (monitor_id),
         CAST(coalesce(picked.n, 0) AS INT) AS samples,
         CAST(CASE WHEN coalesce(picked.n, 0) >= m.min_s THEN
              CASE WHEN picked.n % 2 = 1 THEN arr[picked.n // 2 + 1]
                   ELSE (arr[picked.n // 2] + arr[picked.n // 2 + 1]) // 2 END END AS BIGINT) AS baseline
  FROM s JOIN m USING (monitor_id) LEFT JOIN picked USING (monitor_id, date))
"""

COUNT_BASELINES_SQL = (
    "WITH " + MONITOR_SETTINGS_CTE + "," + BASELINES_CTE + "SELECT monitor_id, date, samples, baseline FROM b"
)

EXPECTED_CTE = """
wk AS (SELECT date_trunc('week', trade_date) AS p, max(trade_date) AS last_day FROM trade_days GROUP BY 1),
mo AS (SELECT date_trunc('month', trade_date) AS p, max(trade_date) AS last_day FROM trade_days GROUP BY 1)
"""


def _expected_expr(d: str, freq: str) -> str:
    return f"""CASE {freq}
      WHEN 'weekly' THEN coalesce(
        (SELECT {d} = wk.last_day FROM wk WHERE wk.p = date_trunc('week', {d})),
        isodow({d}) = 5)
      WHEN 'monthly' THEN coalesce(
        (SELECT {d} = mo.last_day FROM mo WHERE mo.p = date_trunc('month', {d})),
        isodow({d}) <= 5 AND NOT EXISTS (
          SELECT 1 FROM range(1, 4) t(k)
          WHERE CAST({d} + INTERVAL (k) DAY AS DATE) <= last_day({d})
            AND isodow(CAST({d} + INTERVAL (k) DAY AS DATE)) <= 5))
      ELSE true END"""


EXPECTED_DATA_DAYS_SQL = (
    "WITH "
    + EXPECTED_CTE
    + """,
span AS (SELECT date_trunc('year', min(trade_date)) AS a,
                CAST(date_trunc('year', max(trade_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS z FROM trade_days),
days AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
grid AS (SELECT f.frequency, days.date FROM (VALUES ('daily'), ('weekly'), ('monthly')) f(frequency), days)
SELECT frequency, date, """
    + _expected_expr("date", "frequency")
    + " AS expected FROM grid"
)

TABLE_HEALTH_SQL = (
    "WITH "
    + MONITOR_SETTINGS_CTE
    + ","
    + BASELINES_CTE
    + ","
    + EXPECTED_CTE
    + """,
h AS (
  SELECT monitor_id, date, row_count, status AS raw_status,
         """
    + _expected_expr("date", "freq")
    + """ AS expected,
         check_enabled AND row_count > 0 AS checked,
         CASE WHEN pct IS NULL OR pct <= 0 THEN
              CASE freq WHEN 'weekly' THEN 0.4 WHEN 'monthly' THEN 0.5 ELSE 0.3 END
              WHEN pct > 1 THEN pct / 100 ELSE pct END AS thr,
         samples, baseline
  FROM b WHERE enabled),
j AS (
  SELECT monitor_id, date, row_count, raw_status, expected, thr,
         CASE WHEN checked THEN samples ELSE 0 END AS samples,
         CASE WHEN checked THEN baseline END AS baseline
  FROM h),
k AS (
  SELECT *, abs(row_count - baseline) / baseline AS deviation,
         coalesce(CASE WHEN baseline >= 1000 THEN abs(row_count - baseline) / baseline >= thr
              ELSE abs(row_count - baseline) / baseline >= greatest(thr, 0.5)
                   AND abs(row_count - baseline) >= 100 END, false) AS anomaly
  FROM j)
SELECT monitor_id, date, CASE WHEN row_count = -1 THEN NULL ELSE row_count END AS row_count, raw_status,
       CASE WHEN raw_status = 'zero' AND row_count = 0 AND NOT expected THEN 'success'
            WHEN raw_status = 'success' AND anomaly AND expected THEN 'zero'
            ELSE raw_status END AS status,
       expected, CAST(samples AS INT) AS samples, baseline, CAST(deviation AS DOUBLE) AS deviation, anomaly
FROM k
"""
)

GROUP_HEALTH_SUMMARY_SQL = (
    "WITH th AS ("
    + TABLE_HEALTH_SQL
    + """)
SELECT monitors.group_id, th.date, count(*) AS n_monitors,
       count(*) FILTER (WHERE th.status = 'zero') AS n_zero,
       count(*) FILTER (WHERE th.status = 'failed') AS n_failed,
       count(*) FILTER (WHERE th.anomaly) AS n_anomalies,
       count(*) FILTER (WHERE th.expected AND th.raw_status = 'zero') AS n_expected_missing
FROM th LEFT JOIN monitors USING (monitor_id)
GROUP BY monitors.group_id, th.date
"""
)

ACTIVE_MONITORS_SQL = """
SELECT monitor_id, database, table_name,
       CASE lower(trim(coalesce(frequency, '')))
            WHEN 'weekly' THEN 'weekly' WHEN '1w' THEN 'weekly'
            WHEN 'monthly' THEN 'monthly' WHEN '1m' THEN 'monthly'
            ELSE 'daily' END AS frequency
FROM monitors
WHERE enabled AND group_id IN ('grp_bars', 'grp_fin', 'grp_factor', 'grp_index', 'grp_misc')
  AND database <> 'dfs://wsd_long'
"""

GROUP_MONITOR_COUNTS_SQL = """
WITH g AS (
  SELECT * FROM (VALUES ('grp_bars', 1), ('grp_fin', 2), ('grp_factor', 3), ('grp_index', 4), ('grp_misc', 5)) t(group_id, sort_order)
  UNION ALL
  SELECT DISTINCT group_id, NULL FROM monitors
  WHERE group_id IS NOT NULL AND group_id NOT IN ('grp_bars', 'grp_fin', 'grp_factor', 'grp_index', 'grp_misc'))
SELECT g.group_id, CAST(g.sort_order AS INT) AS sort_order,
       (SELECT count(*) FROM monitors WHERE monitors.group_id = g.group_id) AS n_monitors,
       (SELECT count(*) FROM monitors WHERE monitors.group_id = g.group_id AND enabled) AS n_enabled
FROM g
"""

SEARCH_MONITORS_SQL = """
SELECT monitor_id, database, table_name FROM monitors
WHERE enabled AND (strpos(lower(database), 'bars') > 0 OR strpos(lower(table_name), 'bars') > 0
                   OR strpos(lower(monitor_id), 'bars') > 0)
"""

NORMALIZE_MONITOR_LABELS_SQL = """
SELECT monitor_id,
       CASE lower(trim(coalesce(frequency, ''), ' \t\n\r'))
            WHEN 'weekly' THEN 'weekly' WHEN '1w' THEN 'weekly'
            WHEN 'monthly' THEN 'monthly' WHEN '1m' THEN 'monthly'
            ELSE 'daily' END AS frequency
FROM monitors
"""

PREVIOUS_TRADING_DAY_SQL = """
SELECT d.date, coalesce((SELECT max(trade_date) FROM trade_days WHERE trade_date <= d.date - 1),
                        CAST(d.date - 1 AS DATE)) AS prev_trade_date
FROM (SELECT DISTINCT date FROM row_snapshots) d
"""

RECENT_TRADING_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC) AS INT) AS rank, trade_date
FROM trade_days WHERE trade_date <= DATE '2024-06-28'
QUALIFY rank <= 30
"""

SYNC_MONITOR_CATALOG_SQL = """
WITH cols AS (
  SELECT 'dfs://ops_test' AS database, table_name, column_name, column_index AS ordinal, data_type
  FROM duckdb_columns()
  WHERE table_name IN ('trade_days', 'code_map', 'bar_feed', 'panel_feed', 'feed_batches', 'member_feed',
                       'monitors', 'row_snapshots', 'task_defs', 'task_runs', 'dag_defs', 'agent_messages')
),
scored AS (
  SELECT *,
         CASE lower(column_name)
           WHEN 'date' THEN 1 WHEN 'trade_date' THEN 2 WHEN 'report_date' THEN 3 WHEN 'update_date' THEN 4
           WHEN 'end_date' THEN 5 WHEN 'datetime' THEN 6 WHEN 'time' THEN 7
           ELSE CASE WHEN lower(column_name) LIKE '%date%' OR data_type = 'DATE' OR data_type LIKE 'TIMESTAMP%'
                     THEN 100 + ordinal END
         END AS priority
  FROM cols
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY database, table_name ORDER BY priority) AS rn
  FROM scored WHERE priority IS NOT NULL
)
SELECT substr(regexp_replace('mon_' || database || '_' || table_name, '[^A-Za-z0-9]+', '_', 'g'), 1, 64) AS monitor_id,
       database, table_name, column_name AS date_column,
       CASE WHEN data_type = 'VARCHAR' THEN 'iso_text'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'yyyymmdd'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE 'date' END AS date_format
FROM picked WHERE rn = 1
"""

MONITOR_CATALOG_REMOVALS_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_listing)
SELECT d.date, m.monitor_id, m.database, m.table_name,
       CASE WHEN (d.date, m.database) IN (SELECT date, database FROM store_listing) THEN 'table missing' ELSE 'database missing' END AS reason,
       (SELECT count(*) FROM row_snapshots s WHERE s.monitor_id = m.monitor_id) AS snapshots
FROM monitors m, d
WHERE m.database <> 'dfs://wsd_long'
  AND NOT EXISTS (SELECT 1 FROM store_listing l WHERE l.date = d.date AND l.database = m.database AND (l.table_name = m.table_name OR l.error_message IS NOT NULL))
"""
