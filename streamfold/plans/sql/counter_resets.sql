-- Samples, resets and the time of the last reset per counter series (instance, raw_name).
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE raw_name LIKE '%-total' AND (isfinite(value) OR isinf(value))),
p AS (SELECT instance, raw_name, ts, value,
             lag(value) OVER (PARTITION BY instance, raw_name ORDER BY ts, value) AS prev
      FROM s)
SELECT instance, raw_name, count(*) AS n_samples,
       count(*) FILTER (WHERE prev IS NOT NULL AND value < prev) AS n_resets,
       max(ts) FILTER (WHERE prev IS NOT NULL AND value < prev) AS last_reset_ts
FROM p
GROUP BY instance, raw_name
