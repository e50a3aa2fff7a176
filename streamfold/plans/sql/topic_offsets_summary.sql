-- Per topic partition over all record tables: records, stored rows, ranges and null counts.
WITH r AS (
  SELECT * FROM chat_records UNION ALL SELECT * FROM log_records UNION ALL SELECT * FROM cdc_records
),
d AS (SELECT DISTINCT * FROM r)
SELECT d.topic, d.partition, count(*) AS n_records,
       (SELECT count(*) FROM r WHERE r.topic = d.topic AND r.partition = d.partition) AS n_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM d
GROUP BY d.topic, d.partition
