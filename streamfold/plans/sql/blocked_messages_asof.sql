-- Moderation as of arrival: drop a message when the last accepted block action of its recipient
-- about its sender before it is block; else mask tokens whose cleaned, folded form is a global
-- dictionary entry in force at its arrival (one star per byte), rejoining with single spaces.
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
u AS (
  SELECT record_key AS recipient, f_1 AS sender, arrival, topic, partition, "offset", f_2 AS action,
         NULL AS id, NULL AS content, NULL::BIGINT AS event_time, 0 AS side
  FROM b WHERE f_2 IN ('block', 'unblock') AND record_key IS NOT NULL
  UNION ALL
  SELECT f_2, f_1, arrival, topic, partition, "offset", NULL, f_0, f_3, f_4, 1 FROM m
),
judged AS (
  SELECT *, last_value(action IGNORE NULLS) OVER w AS last_action,
         last_value(CASE WHEN side = 0 THEN "offset" END IGNORE NULLS) OVER w AS last_action_offset
  FROM u
  WINDOW w AS (PARTITION BY recipient, sender ORDER BY arrival, topic, partition, "offset", side
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
allmsgs AS (SELECT *, coalesce(last_action, '') = 'block' AS blocked FROM judged WHERE side = 1),
delivered AS (SELECT * FROM allmsgs WHERE false),
dict AS (
  SELECT lower(replace(replace(f_0, 'İ', 'i'), 'Σ', 'σ')) AS word_key, f_1 AS action,
         struct_pack(a := arrival, t := topic, p := partition, o := "offset") AS seqk
  FROM c WHERE f_1 IN ('add', 'remove') AND record_key = 'global'
),
iv AS (
  SELECT word_key, action, seqk AS lo, lead(seqk) OVER (PARTITION BY word_key ORDER BY seqk) AS hi FROM dict
),
toks AS (
  SELECT partition, "offset", struct_pack(a := arrival, t := topic, p := partition, o := "offset") AS seqk,
         unnest(tl) AS tok, unnest(generate_series(1, len(tl))) AS pos
  FROM (SELECT *, list_filter(regexp_split_to_array(content, '[\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda x: x <> '') AS tl
        FROM delivered)
),
flagged AS (
  SELECT t.partition, t."offset", t.pos, t.tok,
         EXISTS (SELECT 1 FROM iv WHERE iv.action = 'add'
                   AND iv.word_key = lower(replace(replace(trim(t.tok, '.,!?;:"'''), 'İ', 'i'), 'Σ', 'σ'))
                   AND iv.lo < t.seqk AND (iv.hi IS NULL OR t.seqk < iv.hi)) AS hit
  FROM toks t
),
masked AS (
  SELECT partition, "offset",
         string_agg(CASE WHEN hit THEN repeat('*', strlen(tok)) ELSE tok END, ' ' ORDER BY pos) AS masked_text,
         bool_or(hit) AS any_hit, count(*) FILTER (WHERE hit) AS n_hit
  FROM flagged GROUP BY partition, "offset"
)
SELECT partition, "offset", id, sender, recipient, last_action_offset AS block_offset
FROM allmsgs WHERE blocked

