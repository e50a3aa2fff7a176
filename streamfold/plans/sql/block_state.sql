-- Records decoded like Go's JSON decoder: one object or null, names matched ignoring case, last wins,
-- strings for text and 64-bit integers for times, missing or null fields empty or 0.
-- Pairs whose last accepted action, in arrival order, is block; state belongs to the record key.
WITH recs AS (SELECT DISTINCT * FROM chat_records WHERE topic = 'blocked_users'),
t AS (SELECT topic, partition, "offset", "timestamp" AS arrival, try(decode(key)) AS record_key, try(decode(value)) AS txt FROM recs),
k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_keys(txt) END AS ks,
             json_valid(txt) AND json_type(txt) IN ('OBJECT', 'NULL') AS shape_ok FROM t),
f AS (SELECT *,
  list_filter(ks, lambda x: lower(x) = 'blocker_id')[-1] AS k_0,
  list_filter(ks, lambda x: lower(x) = 'blocked_id')[-1] AS k_1,
  list_filter(ks, lambda x: lower(x) = 'action')[-1] AS k_2,
  list_filter(ks, lambda x: lower(x) = 'timestamp')[-1] AS k_3
 FROM k WHERE shape_ok),
v AS (SELECT *, json_extract(txt, '$."' || k_0 || '"') AS v_0, json_extract(txt, '$."' || k_1 || '"') AS v_1, json_extract(txt, '$."' || k_2 || '"') AS v_2, json_extract(txt, '$."' || k_3 || '"') AS v_3 FROM f),
decoded AS (
 SELECT topic, partition, "offset", arrival, record_key, coalesce(v_0 ->> '$', '') AS f_0, coalesce(v_1 ->> '$', '') AS f_1, coalesce(v_2 ->> '$', '') AS f_2, coalesce(TRY_CAST(v_3 AS BIGINT), 0) AS f_3
 FROM v
 WHERE coalesce(json_type(v_0), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_1), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_2), 'NULL') IN ('VARCHAR', 'NULL') AND (coalesce(json_type(v_3), 'NULL') = 'NULL' OR (json_type(v_3) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_3 AS BIGINT) IS NOT NULL))
),
valid AS (SELECT * FROM decoded WHERE f_2 IN ('block', 'unblock') AND record_key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY record_key, f_1 ORDER BY arrival DESC, topic DESC, partition DESC, "offset" DESC) AS rn FROM valid)
SELECT record_key AS blocker, f_1 AS blocked, f_3 AS blocked_at, "offset" AS last_offset
FROM ranked WHERE rn = 1 AND f_2 = 'block'
