"""Reference SQL (DuckDB) for the lineage jobs, written independently of the Spark plans.

Graph walks are recursive CTEs with ``UNION`` (set semantics), so they stop on cycles:
reachability is a closure, a node lies on a cycle when it reaches itself, and levels are
the longest walk over the part of the graph that no cycle reaches.
"""

from panelops.plans.runs_sql import COVERED_DAYS_CTE

# Parsed definitions: the array elements of nodes and edges, an unreadable column giving none.
_PARSED = """
p AS (
  SELECT pipeline_id, enabled, entry_task_ids,
         coalesce(json_type(CASE WHEN json_valid(nodes) THEN nodes ELSE 'null' END) = 'ARRAY', false) AS nodes_ok,
         coalesce(json_type(CASE WHEN json_valid(edges) THEN edges ELSE 'null' END) = 'ARRAY', false) AS edges_ok,
         nodes, edges
  FROM dag_defs
),
node_elems AS (
  SELECT pipeline_id, json_extract_string(v, '$.task_id') AS task_id
  FROM (SELECT pipeline_id, unnest(json_extract(CASE WHEN nodes_ok THEN nodes ELSE '[]' END, '$[*]')) AS v FROM p)
),
edge_elems AS (
  SELECT pipeline_id, json_extract_string(v, '$.from') AS parent, json_extract_string(v, '$.to') AS child
  FROM (SELECT pipeline_id, unnest(json_extract(CASE WHEN edges_ok THEN edges ELSE '[]' END, '$[*]')) AS v FROM p)
),
listed AS (SELECT DISTINCT pipeline_id, task_id FROM node_elems WHERE task_id IS NOT NULL),
e AS (SELECT DISTINCT pipeline_id, parent, child FROM edge_elems WHERE parent IS NOT NULL AND child IS NOT NULL),
nodes AS (
  SELECT * FROM listed
  UNION
  SELECT pipeline_id, parent FROM e WHERE pipeline_id NOT IN (SELECT pipeline_id FROM listed)
  UNION
  SELECT pipeline_id, child FROM e WHERE pipeline_id NOT IN (SELECT pipeline_id FROM listed)
)
"""

GRAPH_TABLES_SQL = """
SELECT pipeline_id,
       CAST(CASE WHEN coalesce(json_type(CASE WHEN json_valid(nodes) THEN nodes ELSE 'null' END) = 'ARRAY', false) THEN json_array_length(CASE WHEN json_valid(nodes) THEN nodes ELSE '[]' END) ELSE 0 END AS INTEGER) AS n_nodes,
       CAST(CASE WHEN coalesce(json_type(CASE WHEN json_valid(edges) THEN edges ELSE 'null' END) = 'ARRAY', false) THEN json_array_length(CASE WHEN json_valid(edges) THEN edges ELSE '[]' END) ELSE 0 END AS INTEGER) AS n_edges
FROM dag_defs
"""

GRAPH_ENTRIES_SQL = f"""
WITH {_PARSED},
explicit AS (
  SELECT DISTINCT pipeline_id, task_id
  FROM (SELECT pipeline_id, unnest(CAST(json_extract_string(CASE WHEN json_valid(entry_task_ids) THEN entry_task_ids ELSE '[]' END, '$[*]') AS VARCHAR[])) AS task_id
        FROM p
        WHERE enabled AND coalesce(json_type(CASE WHEN json_valid(entry_task_ids) THEN entry_task_ids ELSE 'null' END) = 'ARRAY', false)
          AND json_array_length(CASE WHEN json_valid(entry_task_ids) THEN entry_task_ids ELSE '[]' END) > 0)
  WHERE task_id IS NOT NULL
)
SELECT * FROM explicit
UNION
SELECT n.pipeline_id, n.task_id
FROM nodes n JOIN p ON p.pipeline_id = n.pipeline_id
WHERE p.enabled
  AND n.pipeline_id NOT IN (SELECT pipeline_id FROM explicit)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.pipeline_id = n.pipeline_id AND e.child = n.task_id)
"""

RUN_PIPELINES_SQL = f"""
WITH {_PARSED},
only_one AS (
  SELECT task_id, min(n.pipeline_id) AS pipeline_id
  FROM nodes n JOIN p ON p.pipeline_id = n.pipeline_id
  WHERE p.enabled
  GROUP BY task_id HAVING count(*) = 1
)
SELECT r.exec_id, coalesce(nullif(r.pipeline_id, ''), o.pipeline_id) AS pipeline_id,
       CASE WHEN nullif(r.pipeline_id, '') IS NOT NULL THEN 'recorded' WHEN o.pipeline_id IS NOT NULL THEN 'task' END AS source
FROM task_runs r LEFT JOIN only_one o ON o.task_id = r.task_id
"""

GRAPH_VIOLATIONS_SQL = f"""
WITH RECURSIVE {_PARSED},
reach(pipeline_id, a, b) AS (
  SELECT pipeline_id, parent, child FROM e
  UNION
  SELECT r.pipeline_id, r.a, e.child FROM reach r JOIN e ON e.pipeline_id = r.pipeline_id AND e.parent = r.b
)
SELECT pipeline_id, 'bad_json' AS kind, 'nodes' AS detail FROM p WHERE NOT nodes_ok
UNION SELECT pipeline_id, 'bad_json', 'edges' FROM p WHERE NOT edges_ok
UNION SELECT pipeline_id, 'unknown_task', task_id FROM listed WHERE task_id NOT IN (SELECT task_id FROM task_defs)
UNION SELECT pipeline_id, 'repeated_node', task_id FROM node_elems WHERE task_id IS NOT NULL GROUP BY 1, 3 HAVING count(*) > 1
UNION SELECT pipeline_id, 'self_loop', parent FROM e WHERE parent = child
UNION SELECT x.pipeline_id, 'dangling_edge', x.parent || '>' || x.child
      FROM edge_elems x
      WHERE x.parent IS NOT NULL AND x.child IS NOT NULL
        AND x.pipeline_id IN (SELECT pipeline_id FROM listed)
        AND ((x.pipeline_id, x.parent) NOT IN (SELECT pipeline_id, task_id FROM listed)
             OR (x.pipeline_id, x.child) NOT IN (SELECT pipeline_id, task_id FROM listed))
UNION SELECT pipeline_id, 'repeated_edge', parent || '>' || child
      FROM edge_elems WHERE parent IS NOT NULL AND child IS NOT NULL GROUP BY pipeline_id, parent, child HAVING count(*) > 1
UNION SELECT pipeline_id, 'cycle', a FROM reach WHERE a = b
"""

GRAPH_LEVELS_SQL = f"""
WITH RECURSIVE {_PARSED},
ce AS (
  SELECT e.* FROM e
  JOIN nodes a ON a.pipeline_id = e.pipeline_id AND a.task_id = e.parent
  JOIN nodes b ON b.pipeline_id = e.pipeline_id AND b.task_id = e.child
),
reach(pipeline_id, a, b) AS (
  SELECT pipeline_id, parent, child FROM ce
  UNION
  SELECT r.pipeline_id, r.a, ce.child FROM reach r JOIN ce ON ce.pipeline_id = r.pipeline_id AND ce.parent = r.b
),
on_cycle AS (SELECT DISTINCT pipeline_id, a AS task_id FROM reach WHERE a = b),
tainted AS (
  SELECT pipeline_id, task_id FROM on_cycle
  UNION
  SELECT r.pipeline_id, r.b FROM reach r JOIN on_cycle c ON c.pipeline_id = r.pipeline_id AND c.task_id = r.a
),
clean AS (SELECT * FROM nodes EXCEPT SELECT * FROM tainted),
ok_e AS (SELECT ce.* FROM ce JOIN clean c ON c.pipeline_id = ce.pipeline_id AND c.task_id = ce.child),
walk(pipeline_id, task_id, depth) AS (
  SELECT pipeline_id, task_id, 0 FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM ce WHERE ce.pipeline_id = c.pipeline_id AND ce.child = c.task_id)
  UNION
  SELECT w.pipeline_id, ok_e.child, w.depth + 1 FROM walk w JOIN ok_e ON ok_e.pipeline_id = w.pipeline_id AND ok_e.parent = w.task_id
),
lv AS (SELECT pipeline_id, task_id, max(depth) AS level FROM walk GROUP BY 1, 2)
SELECT n.pipeline_id, n.task_id, CAST(lv.level AS INTEGER) AS level,
       CAST(CASE WHEN lv.level IS NOT NULL
                 THEN row_number() OVER (PARTITION BY n.pipeline_id, lv.level ORDER BY n.task_id) - 1 END AS INTEGER) AS position
FROM nodes n LEFT JOIN lv ON lv.pipeline_id = n.pipeline_id AND lv.task_id = n.task_id
"""

GRAPH_DOWNSTREAM_SQL = f"""
WITH RECURSIVE {_PARSED},
seeds AS (SELECT DISTINCT task_id FROM task_runs WHERE status = -1 AND CAST(start_time AS DATE) = DATE '2024-06-28'),
ok AS (SELECT task_id FROM task_defs WHERE enabled),
ee AS (SELECT * FROM e WHERE child IN (SELECT task_id FROM ok)),
hit(pipeline_id, seed_task_id, task_id) AS (
  SELECT pipeline_id, parent, child FROM ee WHERE parent IN (SELECT task_id FROM seeds)
  UNION
  SELECT h.pipeline_id, h.seed_task_id, ee.child FROM hit h JOIN ee ON ee.pipeline_id = h.pipeline_id AND ee.parent = h.task_id
)
SELECT * FROM hit WHERE task_id <> seed_task_id
"""

DAG_DAY_STATUS_SQL = f"""
WITH {_PARSED},
days AS (SELECT trade_date AS day FROM trade_days WHERE trade_date <= DATE '2024-06-28' ORDER BY trade_date DESC LIMIT 5),
grid AS (
  SELECT n.pipeline_id, n.task_id, d.day
  FROM nodes n JOIN p ON p.pipeline_id = n.pipeline_id AND p.enabled, days d
),
ranked AS (
  SELECT task_id, CAST(start_time AS DATE) AS day, exec_id, status, start_time, end_time,
         row_number() OVER (PARTITION BY task_id, CAST(start_time AS DATE)
                            ORDER BY (status = 1) DESC, start_time DESC, exec_id DESC) AS rn
  FROM task_runs
  WHERE CAST(start_time AS DATE) IN (SELECT day FROM days)
)
SELECT g.pipeline_id, g.task_id, g.day, r.exec_id,
       CASE r.status WHEN 2 THEN 'waiting' WHEN 0 THEN 'running' WHEN 1 THEN 'success'
                     WHEN -1 THEN 'failed' WHEN -2 THEN 'timeout' ELSE 'missing' END AS status,
       r.start_time, r.end_time,
       CASE WHEN r.end_time >= r.start_time THEN date_diff('second', date_trunc('second', r.start_time), date_trunc('second', r.end_time)) END AS duration_s
FROM grid g LEFT JOIN ranked r ON r.task_id = g.task_id AND r.day = g.day AND r.rn = 1
"""

DELETE_CASCADE_SQL = f"""
WITH {_PARSED},
doomed AS (SELECT task_id FROM task_defs WHERE NOT enabled)
SELECT 'task_defs' AS table_name, task_id AS row_id FROM doomed
UNION ALL
SELECT 'task_runs', exec_id FROM task_runs WHERE task_id IN (SELECT task_id FROM doomed)
UNION ALL
SELECT 'edges', pipeline_id || ':' || parent || '>' || child
FROM e WHERE parent IN (SELECT task_id FROM doomed) OR child IN (SELECT task_id FROM doomed)
"""

_PLAN_CTES = f"""
{COVERED_DAYS_CTE.replace("p AS (", "pr AS (").replace("FROM p)", "FROM pr)")},
lvl AS ({GRAPH_LEVELS_SQL}),
days AS (SELECT trade_date AS day FROM trade_days WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-28'),
live AS (SELECT pipeline_id FROM dag_defs WHERE enabled),
ge AS (SELECT e.* FROM e JOIN live USING (pipeline_id)
       JOIN lvl a ON a.pipeline_id = e.pipeline_id AND a.task_id = e.parent
       JOIN lvl b ON b.pipeline_id = e.pipeline_id AND b.task_id = e.child)
"""

BACKFILL_PLAN_SQL = f"""
WITH RECURSIVE {_PARSED}, {_PLAN_CTES},
n AS (SELECT * FROM lvl WHERE pipeline_id IN (FROM live) AND task_id IN (SELECT task_id FROM task_defs WHERE enabled)),
done AS (SELECT DISTINCT f.task_id, cov.day FROM cov JOIN f USING (exec_id) WHERE f.status = 1),
missing AS (SELECT n.pipeline_id, days.day, n.task_id FROM n CROSS JOIN days ANTI JOIN done ON done.task_id = n.task_id AND done.day = days.day),
hit(pipeline_id, day, task_id) AS (
  FROM missing
  UNION
  SELECT h.pipeline_id, h.day, ge.child FROM hit h JOIN ge ON ge.pipeline_id = h.pipeline_id AND ge.parent = h.task_id
  JOIN n ON n.pipeline_id = ge.pipeline_id AND n.task_id = ge.child)
SELECT h.pipeline_id, h.day, h.task_id, CASE WHEN m.task_id IS NULL THEN 'downstream' ELSE 'missing' END AS reason, n.level AS step
FROM hit h JOIN n USING (pipeline_id, task_id)
LEFT JOIN missing m ON m.pipeline_id = h.pipeline_id AND m.day = h.day AND m.task_id = h.task_id
"""

STALE_DOWNSTREAM_OUTPUTS_SQL = f"""
WITH RECURSIVE {_PARSED}, {_PLAN_CTES},
r AS (SELECT f.task_id, cov.day, f.exec_id, f.start_time, f.end_time FROM cov JOIN f USING (exec_id) JOIN days USING (day)
      WHERE f.status = 1 AND f.start_time IS NOT NULL AND f.end_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY f.task_id, cov.day ORDER BY f.end_time DESC, f.exec_id DESC) = 1)
SELECT ge.pipeline_id, a.day, ge.parent AS parent_task_id, ge.child AS child_task_id, a.exec_id AS parent_exec_id, b.exec_id AS child_exec_id
FROM ge JOIN r a ON a.task_id = ge.parent JOIN r b ON b.task_id = ge.child AND b.day = a.day
WHERE ge.parent <> ge.child AND b.start_time < a.end_time
"""

PIPELINE_READINESS_SQL = f"""
WITH {_PARSED}, {COVERED_DAYS_CTE.replace("p AS (", "pr AS (").replace("FROM p)", "FROM pr)")},
t AS (SELECT DISTINCT n.pipeline_id, n.task_id FROM nodes n JOIN p ON p.pipeline_id = n.pipeline_id AND p.enabled JOIN task_defs d ON d.task_id = n.task_id AND d.enabled),
sole AS (SELECT task_id, min(pipeline_id) AS pipeline_id FROM listed WHERE pipeline_id IN (SELECT pipeline_id FROM p WHERE enabled)
         GROUP BY task_id HAVING count(DISTINCT pipeline_id) = 1),
done AS (
  SELECT coalesce(r.pipeline_id, s.pipeline_id) AS pipeline_id, r.task_id, c.day, min(r.end_time) AS at
  FROM task_runs r JOIN (SELECT DISTINCT exec_id, day FROM cov) c ON c.exec_id = r.exec_id LEFT JOIN sole s ON s.task_id = r.task_id
  WHERE r.status = 1 AND r.end_time IS NOT NULL GROUP BY ALL
),
g AS (
  SELECT t.pipeline_id, d.trade_date AS day, count(*) AS tasks, count(done.at) AS done, max(done.at) AS last_at,
         arg_min(t.task_id, (-epoch_us(done.at), t.task_id)) FILTER (WHERE done.at IS NOT NULL) AS last_task
  FROM t CROSS JOIN (SELECT DISTINCT trade_date FROM trade_days WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-28') d
  LEFT JOIN done ON done.pipeline_id = t.pipeline_id AND done.task_id = t.task_id AND done.day = d.trade_date
  GROUP BY t.pipeline_id, d.trade_date
)
SELECT pipeline_id, day, tasks, done, CASE WHEN done = tasks THEN last_at END AS ready_at, CASE WHEN done = tasks THEN last_task END AS last_task_id FROM g
"""
