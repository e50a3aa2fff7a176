-- Chat records decoded like Go's JSON decoder (one object or null, names ignoring case, last wins).
WITH m_t AS (SELECT topic, partition, "offset", "timestamp" AS arrival, try(decode(key)) AS record_key, try(decode(value)) AS txt
  FROM (SELECT DISTINCT * FROM chat_records WHERE topic = 'messages')),
m_k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_keys(txt) END AS ks,
             json_valid(txt) AND json_type(txt) IN ('OBJECT', 'NULL') AS shape_ok FROM m_t),
m_f AS (SELECT *,
  list_filter(ks, lambda x: lower(x) = 'id')[-1] AS k_0,
  list_filter(ks, lambda x: lower(x) = 'from')[-1] AS k_1,
  list_filter(ks, lambda x: lower(x) = 'to')[-1] AS k_2,
  list_filter(ks, lambda x: lower(x) = 'content')[-1] AS k_3,
  list_filter(ks, lambda x: lower(x) = 'timestamp')[-1] AS k_4
 FROM m_k WHERE shape_ok),
m_v AS (SELECT *, json_extract(txt, '$."' || k_0 || '"') AS v_0, json_extract(txt, '$."' || k_1 || '"') AS v_1, json_extract(txt, '$."' || k_2 || '"') AS v_2, json_extract(txt, '$."' || k_3 || '"') AS v_3, json_extract(txt, '$."' || k_4 || '"') AS v_4 FROM m_f),
m AS (
 SELECT topic, partition, "offset", arrival, record_key, coalesce(v_0 ->> '$', '') AS f_0, coalesce(v_1 ->> '$', '') AS f_1, coalesce(v_2 ->> '$', '') AS f_2, coalesce(v_3 ->> '$', '') AS f_3, coalesce(TRY_CAST(v_4 AS BIGINT), 0) AS f_4
 FROM m_v
 WHERE coalesce(json_type(v_0), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_1), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_2), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_3), 'NULL') IN ('VARCHAR', 'NULL') AND (coalesce(json_type(v_4), 'NULL') = 'NULL' OR (json_type(v_4) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_4 AS BIGINT) IS NOT NULL))
),
b_t AS (SELECT topic, partition, "offset", "timestamp" AS arrival, try(decode(key)) AS record_key, try(decode(value)) AS txt
  FROM (SELECT DISTINCT * FROM chat_records WHERE topic = 'blocked_users')),
b_k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_keys(txt) END AS ks,
             json_valid(txt) AND json_type(txt) IN ('OBJECT', 'NULL') AS shape_ok FROM b_t),
b_f AS (SELECT *,
  list_filter(ks, lambda x: lower(x) = 'blocker_id')[-1] AS k_0,
  list_filter(ks, lambda x: lower(x) = 'blocked_id')[-1] AS k_1,
  list_filter(ks, lambda x: lower(x) = 'action')[-1] AS k_2,
  list_filter(ks, lambda x: lower(x) = 'timestamp')[-1] AS k_3
 FROM b_k WHERE shape_ok),
b_v AS (SELECT *, json_extract(txt, '$."' || k_0 || '"') AS v_0, json_extract(txt, '$."' || k_1 || '"') AS v_1, json_extract(txt, '$."' || k_2 || '"') AS v_2, json_extract(txt, '$."' || k_3 || '"') AS v_3 FROM b_f),
b AS (
 SELECT topic, partition, "offset", arrival, record_key, coalesce(v_0 ->> '$', '') AS f_0, coalesce(v_1 ->> '$', '') AS f_1, coalesce(v_2 ->> '$', '') AS f_2, coalesce(TRY_CAST(v_3 AS BIGINT), 0) AS f_3
 FROM b_v
 WHERE coalesce(json_type(v_0), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_1), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_2), 'NULL') IN ('VARCHAR', 'NULL') AND (coalesce(json_type(v_3), 'NULL') = 'NULL' OR (json_type(v_3) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_3 AS BIGINT) IS NOT NULL))
),
c_t AS (SELECT topic, partition, "offset", "timestamp" AS arrival, try(decode(key)) AS record_key, try(decode(value)) AS txt
  FROM (SELECT DISTINCT * FROM chat_records WHERE topic = 'censor-actions')),
c_k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_keys(txt) END AS ks,
             json_valid(txt) AND json_type(txt) IN ('OBJECT', 'NULL') AS shape_ok FROM c_t),
c_f AS (SELECT *,
  list_filter(ks, lambda x: lower(x) = 'word')[-1] AS k_0,
  list_filter(ks, lambda x: lower(x) = 'action')[-1] AS k_1,
  list_filter(ks, lambda x: lower(x) = 'timestamp')[-1] AS k_2
 FROM c_k WHERE shape_ok),
c_v AS (SELECT *, json_extract(txt, '$."' || k_0 || '"') AS v_0, json_extract(txt, '$."' || k_1 || '"') AS v_1, json_extract(txt, '$."' || k_2 || '"') AS v_2 FROM c_f),
c AS (
 SELECT topic, partition, "offset", arrival, record_key, coalesce(v_0 ->> '$', '') AS f_0, coalesce(v_1 ->> '$', '') AS f_1, coalesce(TRY_CAST(v_2 AS BIGINT), 0) AS f_2
 FROM c_v
 WHERE coalesce(json_type(v_0), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(v_1), 'NULL') IN ('VARCHAR', 'NULL') AND (coalesce(json_type(v_2), 'NULL') = 'NULL' OR (json_type(v_2) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_2 AS BIGINT) IS NOT NULL))
),
valid_b AS (SELECT * FROM b WHERE f_2 IN ('block', 'unblock') AND record_key IS NOT NULL
            AND arrival <= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY record_key, f_1 ORDER BY arrival DESC, topic DESC, partition DESC, "offset" DESC) AS rn FROM valid_b)
SELECT record_key AS blocker, f_1 AS blocked, f_3 AS blocked_at, "offset" AS last_offset
FROM ranked WHERE rn = 1 AND f_2 = 'block'
