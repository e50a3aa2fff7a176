-- Hourly counter increase (a fall is a reset, counting the new value) per connector task.
WITH s AS (
  SELECT DISTINCT instance, ts, value,
         regexp_extract(raw_name, '^kafka\.connect<type=(source|sink)-task-metrics, connector=(.+), task=(.+)><>(.+-total)$', 2) AS connector,
         regexp_extract(raw_name, '^kafka\.connect<type=(source|sink)-task-metrics, connector=(.+), task=(.+)><>(.+-total)$', 3) AS task,
         regexp_extract(raw_name, '^kafka\.connect<type=(source|sink)-task-metrics, connector=(.+), task=(.+)><>(.+-total)$', 4) AS metric
  FROM metric_samples
  WHERE regexp_full_match(raw_name, 'kafka\.connect<type=(source|sink)-task-metrics, connector=(.+), task=(.+)><>(.+-total)')
    AND (isfinite(value) OR isinf(value))
),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, connector, task, metric ORDER BY ts, value) AS prev FROM s)
SELECT connector, task, metric, date_trunc('hour', ts) AS hour,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) / 3600.0 AS records_per_second
FROM p WHERE prev IS NOT NULL
GROUP BY connector, task, metric, date_trunc('hour', ts)
