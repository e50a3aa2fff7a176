-- Records decoded like Go's JSON decoder: one object or null, names matched ignoring case, last wins,
-- strings for text and 64-bit integers for times, missing or null fields empty or 0.
WITH recs AS (SELECT DISTINCT * FROM chat_records WHERE topic = 'messages'),
t AS (SELECT topic, partition, "offset", "timestamp" AS arrival, try(decode(key)) AS record_key, try(decode(value)) AS txt FROM recs),
k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_keys(txt) END AS ks,
             json_valid(txt) AND json_type(txt) IN ('OBJECT', 'NULL') AS shape_ok FROM t),
f AS (SELECT *,
  list_filter(ks, lambda x: lower(x) = 'id')[-1] AS k_0,
  list_filter(ks, lambda x: lower(x) = 'from')[-1] AS k_1,
  list_filter(ks, lambda x: lower(x) = 'to')[-1] AS k_2,
  list_filter(ks, lambda x: lower(x) = 'content')[-1] AS k_3,
  list_filter(ks, lambda x: lower(x) = 'timestamp')[-1] AS k_4
 FROM k WHERE shape_ok),
v AS (SELECT *, json_extract(txt, '$."' || k_0 || '"') AS v_0, json_extract(txt, '$."' || k_1 || '"') AS v_1, json_extract(txt, '$."' || k_2 || '"') AS v_2, json_extract(txt, '$."' || k_3 || '"') AS v_3, json_extract(txt, '$."' || k_4 || '"') AS v_4 FROM f),
decoded AS (
 SELECT topic, partition, "offset", arrival, record_key, coalesce(v_0 ->> '$', '') AS f_0, coalesce(v_1 ->> '$', '') AS f_1, coalesce(v_2 ->> '$', '') AS f_2, coalesce(v_3 ->> '$', '') AS f_3, coalesce(TRY_CAST(v_4 AS BIGINT), 0) AS f_4
 FROM v
 WHERE coalesce(json_type(v_0), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_1), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_2), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_3), 'NULL') IN ('VARCHAR', 'NULL') AND (coalesce(json_type(v_4), 'NULL') = 'NULL' OR (json_type(v_4) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_4 AS BIGINT) IS NOT NULL))
)
SELECT partition, "offset", arrival, record_key, f_0 AS id, f_1 AS sender, f_2 AS recipient, f_3 AS content,
       f_4 AS event_time
FROM decoded
