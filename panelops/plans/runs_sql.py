"""Reference SQL (DuckDB dialect) for the run-history jobs, used by the tests."""

from panelops.plans.health_sql import TABLE_HEALTH_SQL

COVERED_DAYS_CTE = """
p AS (
  SELECT exec_id, task_id, status, start_time, end_time,
         CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT' THEN params END AS j
  FROM task_runs),
f AS (
  SELECT *,
    CASE WHEN json_type(j, '$.trade_date') = 'VARCHAR'
         THEN CAST(try_strptime(json_extract_string(j, '$.trade_date'), '%Y%m%d') AS DATE) END AS td,
    CASE WHEN json_type(j, '$.start_date') = 'VARCHAR'
         THEN CAST(try_strptime(json_extract_string(j, '$.start_date'), '%Y%m%d') AS DATE) END AS sd,
    CASE WHEN json_type(j, '$.end_date') = 'VARCHAR'
         THEN CAST(try_strptime(json_extract_string(j, '$.end_date'), '%Y%m%d') AS DATE) END AS ed
  FROM p),
rng AS (
  SELECT exec_id, CAST(unnest(generate_series(sd, ed, INTERVAL 1 DAY)) AS DATE) AS day
  FROM f WHERE td IS NULL AND sd IS NOT NULL AND ed IS NOT NULL AND sd <= ed),
wk AS (
  SELECT exec_id, day FROM (
    SELECT exec_id, day, row_number() OVER (PARTITION BY exec_id ORDER BY day) AS k
    FROM rng WHERE isodow(day) <= 5) WHERE k <= 120),
cov AS (
  SELECT exec_id, td AS day FROM f WHERE td IS NOT NULL
  UNION ALL SELECT exec_id, day FROM wk
  UNION ALL SELECT exec_id, CAST(start_time AS DATE) FROM f
    WHERE td IS NULL AND start_time IS NOT NULL AND exec_id NOT IN (SELECT exec_id FROM wk))
"""

RUN_COVERED_DAYS_SQL = "WITH " + COVERED_DAYS_CTE + "SELECT DISTINCT exec_id, day FROM cov"

LABEL = """CASE {s} WHEN 2 THEN 'waiting' WHEN 0 THEN 'running' WHEN 1 THEN 'success'
             WHEN -1 THEN 'failed' WHEN -2 THEN 'timeout' END"""

TASK_DAY_COVERAGE_SQL = (
    "WITH "
    + COVERED_DAYS_CTE
    + """,
days AS (SELECT trade_date AS day FROM trade_days WHERE trade_date <= DATE '2024-06-28'
         ORDER BY trade_date DESC LIMIT 30),
c AS (SELECT DISTINCT cov.exec_id, cov.day, f.task_id, f.status, coalesce(f.end_time, f.start_time) AS t
      FROM cov JOIN f USING (exec_id)),
lat AS (SELECT task_id, day, exec_id, status FROM c
        QUALIFY row_number() OVER (PARTITION BY task_id, day ORDER BY t DESC NULLS FIRST, exec_id DESC) = 1),
ok AS (SELECT task_id, day, exec_id FROM c WHERE status = 1
       QUALIFY row_number() OVER (PARTITION BY task_id, day ORDER BY t DESC NULLS FIRST, exec_id DESC) = 1)
SELECT t.task_id, d.day,
       CASE WHEN ok.exec_id IS NOT NULL THEN 'success'
            WHEN lat.exec_id IS NOT NULL THEN """
    + LABEL.format(s="lat.status")
    + """
            ELSE 'not_downloaded' END AS status,
       lat.exec_id AS latest_exec_id, ok.exec_id AS latest_success_exec_id
FROM (SELECT DISTINCT task_id FROM task_defs) t CROSS JOIN days d
LEFT JOIN lat ON lat.task_id = t.task_id AND lat.day = d.day
LEFT JOIN ok ON ok.task_id = t.task_id AND ok.day = d.day
"""
)

RUN_KPIS_SQL = """
WITH r AS (
  SELECT CAST(start_time AS DATE) AS day, status,
         CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
              THEN date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) END AS secs
  FROM task_runs WHERE start_time IS NOT NULL)
SELECT day, count(*) AS total, count(*) FILTER (WHERE status = 0) AS running,
       count(*) FILTER (WHERE status = 1) AS succeeded,
       CAST(floor(100.0 * count(*) FILTER (WHERE status = 1) / count(*)) AS INT) AS success_rate,
       CAST(floor(avg(secs) FILTER (WHERE status IN (1, -1, -2) AND secs IS NOT NULL)) AS BIGINT) AS avg_duration_s
FROM r GROUP BY day
"""

RUN_TREND_SQL = """
SELECT CAST(d AS DATE) AS day,
       (SELECT count(*) FROM task_runs WHERE CAST(start_time AS DATE) = CAST(d AS DATE)) AS total,
       (SELECT count(*) FROM task_runs WHERE CAST(start_time AS DATE) = CAST(d AS DATE) AND status = 1) AS succeeded
FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
"""

RUN_STATUS_COUNTS_SQL = """
SELECT i.task_id,
       count(r.exec_id) AS total,
       count(r.exec_id) FILTER (WHERE r.status = 1) AS success,
       count(r.exec_id) FILTER (WHERE r.status = 0) AS running,
       count(r.exec_id) FILTER (WHERE r.status = 2) AS waiting,
       count(r.exec_id) FILTER (WHERE r.status IN (-1, -2)) AS errors
FROM (SELECT task_id FROM task_defs UNION SELECT task_id FROM task_runs) i
LEFT JOIN task_runs r ON r.task_id = i.task_id
GROUP BY i.task_id
"""

RECENT_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.start_time DESC, r.exec_id DESC) AS INT) AS rank,
       r.exec_id, r.task_id, coalesce(t.name, r.task_id) AS task_name, r.status, r.start_time, r.end_time
FROM task_runs r LEFT JOIN task_defs t USING (task_id)
WHERE r.status IN (-1, -2) AND r.start_time IS NOT NULL
QUALIFY rank <= 10
"""

SEARCH_RUNS_SQL = """
SELECT r.exec_id, r.task_id, coalesce(t.name, r.task_id) AS task_name, r.status, r.start_time, r.end_time
FROM task_runs r LEFT JOIN task_defs t USING (task_id)
WHERE (strpos(lower(r.task_id), 'bar_1d') > 0 OR strpos(lower(coalesce(t.name, r.task_id)), 'bar_1d') > 0)
  AND r.status = -1
  AND CAST(coalesce(r.end_time, r.start_time) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

RUN_HISTORY_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY start_time DESC NULLS LAST, exec_id DESC) AS position, exec_id,
         count(*) OVER () AS total
  FROM task_runs)
WHERE position BETWEEN 101 AND 150
"""

RUN_DURATIONS_SQL = """
WITH d AS (
  SELECT exec_id,
         CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
              THEN date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) END AS s
  FROM task_runs)
SELECT exec_id, s AS seconds,
       CASE WHEN s IS NULL THEN NULL ELSE
         (CASE WHEN s // 3600 > 0 THEN CAST(s // 3600 AS VARCHAR) || 'h' ELSE '' END) ||
         (CASE WHEN (s % 3600) // 60 > 0 THEN CAST((s % 3600) // 60 AS VARCHAR) || 'm' ELSE '' END) ||
         (CASE WHEN s % 60 > 0 OR s < 60 THEN CAST(s % 60 AS VARCHAR) || 's' ELSE '' END) END AS text
FROM d
"""

HEARTBEATS_CTE = """
hb AS (
  SELECT msg_id, node_id, sent_at,
         json_extract_string(body, '$.ip') AS ip, json_extract_string(body, '$.os_type') AS os_type,
         TRY_CAST(json_extract(body, '$.cpu_load') AS DOUBLE) AS cpu_load,
         TRY_CAST(json_extract(body, '$.mem_usage') AS DOUBLE) AS mem_usage
  FROM agent_messages WHERE kind = 'heartbeat')
"""

NODE_STATUS_SQL = (
    "WITH "
    + HEARTBEATS_CTE
    + """,
nodes AS (SELECT node_id FROM hb UNION SELECT target_node_id FROM task_defs WHERE target_node_id IS NOT NULL),
newest AS (SELECT * FROM hb WHERE sent_at <= TIMESTAMP '2024-06-30 23:00:00'
           QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY sent_at DESC, msg_id DESC) = 1)
SELECT n.node_id,
       CASE WHEN EXISTS (SELECT 1 FROM task_runs r WHERE r.node_id = n.node_id AND r.status = 0) THEN 'busy'
            WHEN newest.sent_at > TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 90 SECOND THEN 'online'
            ELSE 'offline' END AS status,
       newest.sent_at AS last_heartbeat, newest.ip, newest.os_type, newest.cpu_load, newest.mem_usage
FROM nodes n LEFT JOIN newest USING (node_id)
"""
)

FLEET_HEALTH_SQL = (
    "WITH ns AS ("
    + NODE_STATUS_SQL
    + """)
SELECT CASE WHEN strpos(lower(os_type), 'win') > 0 THEN 'windows' ELSE 'linux' END AS os,
       count(*) FILTER (WHERE status = 'busy') AS n_busy,
       count(*) FILTER (WHERE status = 'online') AS n_online,
       count(*) FILTER (WHERE status = 'offline') AS n_offline
FROM ns WHERE node_id IN (SELECT target_node_id FROM task_defs)
GROUP BY 1
"""
)

FIND_STALE_RUNS_SQL = (
    "WITH "
    + HEARTBEATS_CTE
    + """,
c AS (
  SELECT r.exec_id, r.task_id, r.node_id,
         (epoch_us(TIMESTAMP '2024-06-30 23:00:00') - epoch_us(r.start_time)) // 1000000 AS elapsed_s,
         CASE WHEN t.timeout_sec > 0 THEN t.timeout_sec ELSE 3600 END AS lim,
         EXISTS (SELECT 1 FROM hb WHERE hb.node_id = r.node_id AND hb.sent_at <= TIMESTAMP '2024-06-30 23:00:00'
                 AND hb.sent_at > TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 90 SECOND) AS live
  FROM task_runs r LEFT JOIN task_defs t USING (task_id)
  WHERE r.status = 0 AND r.start_time <= TIMESTAMP '2024-06-30 23:00:00')
SELECT exec_id, task_id, node_id, elapsed_s,
       CASE WHEN elapsed_s > lim THEN 'timeout' ELSE 'failed' END AS verdict
FROM c WHERE elapsed_s > lim OR NOT live
"""
)

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'task_runs' AS source, exec_id AS source_id, task_id AS ref_value FROM task_runs
  UNION ALL SELECT 'monitors', monitor_id, unnest(related_task_ids) FROM monitors
  UNION ALL SELECT 'dag_defs', pipeline_id, json_extract_string(unnest(CAST(json_extract(nodes, '$[*]') AS JSON[])), '$.task_id')
    FROM dag_defs WHERE json_valid(nodes) AND json_type(nodes) = 'ARRAY')
SELECT DISTINCT source, source_id, ref_value FROM refs
WHERE ref_value IS NOT NULL AND ref_value NOT IN (SELECT task_id FROM task_defs)
UNION
SELECT 'task_defs', task_id, target_node_id FROM task_defs
WHERE target_node_id IS NOT NULL
  AND target_node_id NOT IN (SELECT node_id FROM agent_messages WHERE kind = 'heartbeat' AND node_id IS NOT NULL)
"""

TASK_OVERVIEW_SQL = """
WITH e AS (
  SELECT json_extract_string(x, '$.from') AS parent, json_extract_string(x, '$.to') AS child
  FROM (SELECT unnest(CAST(json_extract(edges, '$[*]') AS JSON[])) AS x
        FROM dag_defs WHERE json_valid(edges) AND json_type(edges) = 'ARRAY')),
par AS (SELECT child AS task_id, list(DISTINCT parent ORDER BY parent) AS parents
        FROM e WHERE parent IS NOT NULL AND child IS NOT NULL GROUP BY child),
lat AS (SELECT task_id, exec_id, status FROM task_runs
        QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY start_time DESC NULLS LAST, exec_id DESC) = 1)
SELECT t.task_id, coalesce(t.task_category, 'ops') AS category, lat.exec_id AS latest_exec_id,
       coalesce(CASE lat.status WHEN 2 THEN 'waiting' WHEN 0 THEN 'running' WHEN 1 THEN 'success'
                WHEN -1 THEN 'failed' WHEN -2 THEN 'timeout' END, 'waiting') AS latest_status,
       coalesce(par.parents, []) AS parents,
       CASE WHEN len(coalesce(par.parents, [])) > 0 THEN 'dag'
            WHEN t.cron_expr IS NOT NULL AND trim(t.cron_expr, ' \t\n\r') <> '' THEN 'cron'
            ELSE 'manual' END AS trigger
FROM task_defs t LEFT JOIN lat USING (task_id) LEFT JOIN par USING (task_id)
"""

EXPAND_TRADING_DAYS_SQL = """
WITH raw AS (
  SELECT exec_id, CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT' THEN params END AS p FROM task_runs
),
txt AS (
  SELECT exec_id,
         CASE WHEN json_type(p, '$.start_date') = 'VARCHAR' THEN json_extract_string(p, '$.start_date') END AS s,
         CASE WHEN json_type(p, '$.end_date') = 'VARCHAR' THEN json_extract_string(p, '$.end_date') END AS e
  FROM raw
),
r AS (
  SELECT exec_id, CAST(try_strptime(s, ['%Y%m%d', '%Y-%m-%d', '%Y.%m.%d', '%Y/%m/%d']) AS DATE) AS s,
         CAST(try_strptime(e, ['%Y%m%d', '%Y-%m-%d', '%Y.%m.%d', '%Y/%m/%d']) AS DATE) AS e
  FROM txt
),
hit AS (SELECT exec_id, trade_date FROM r JOIN (SELECT DISTINCT trade_date FROM trade_days) t ON t.trade_date BETWEEN r.s AND r.e)
SELECT exec_id, trade_date, TRUE AS from_calendar FROM hit
UNION ALL
SELECT exec_id, d, FALSE FROM (
  SELECT exec_id, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM r WHERE s <= e AND exec_id NOT IN (SELECT exec_id FROM hit)
) WHERE isodow(d) < 6
"""

ZERO_DAY_TASK_STATUS_SQL = f"""
WITH {COVERED_DAYS_CTE},
c AS (SELECT DISTINCT cov.exec_id, cov.day, f.task_id, f.status, coalesce(f.end_time, f.start_time) AS t FROM cov JOIN f USING (exec_id)),
s AS (SELECT task_id, day, bool_or(status = 1) AS ok, arg_max(status, (coalesce(t, TIMESTAMP '0001-01-01'), exec_id)) AS status FROM c GROUP BY ALL)
SELECT h.monitor_id, h.date, m.task_id,
       CASE WHEN s.ok THEN 'success' WHEN s.task_id IS NULL THEN 'not_downloaded' ELSE {LABEL.format(s="s.status")} END AS status
FROM ({TABLE_HEALTH_SQL}) h JOIN (SELECT monitor_id, unnest(list_distinct(related_task_ids)) AS task_id FROM monitors) m USING (monitor_id)
LEFT JOIN s ON s.task_id = m.task_id AND s.day = h.date
WHERE h.expected AND h.raw_status = 'zero'
"""
