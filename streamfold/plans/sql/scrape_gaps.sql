-- Silences longer than an hour between consecutive distinct sample times of an instance.
WITH t AS (SELECT DISTINCT instance, ts FROM metric_samples),
p AS (SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT instance, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 3600
