-- Every change of a task's reported state, ordered by time and then state.
WITH s AS (
  SELECT DISTINCT instance, ts,
         regexp_extract(raw_name, '^kafka\.connect<type=connector-task-metrics, connector=(.+), task=(.+)><>status: ([a-z-]+)$', 1) AS connector,
         regexp_extract(raw_name, '^kafka\.connect<type=connector-task-metrics, connector=(.+), task=(.+)><>status: ([a-z-]+)$', 2) AS task,
         regexp_extract(raw_name, '^kafka\.connect<type=connector-task-metrics, connector=(.+), task=(.+)><>status: ([a-z-]+)$', 3) AS status
  FROM metric_samples
  WHERE regexp_full_match(raw_name, 'kafka\.connect<type=connector-task-metrics, connector=(.+), task=(.+)><>status: ([a-z-]+)')
),
p AS (SELECT *, lag(status) OVER (PARTITION BY instance, connector, task ORDER BY ts, status) AS from_status FROM s)
SELECT instance, connector, task, ts, from_status, status AS to_status
FROM p WHERE from_status IS NOT NULL AND from_status <> status
