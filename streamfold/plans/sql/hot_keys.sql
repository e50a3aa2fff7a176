-- The ten most frequent record keys of each chat topic and their share of the topic.
WITH d AS (SELECT DISTINCT * FROM chat_records WHERE topic IN ('messages', 'blocked_users', 'censor-actions')),
k AS (SELECT topic, key, count(*) AS n_records FROM d GROUP BY topic, key),
t AS (SELECT topic, sum(n_records) AS total FROM k GROUP BY topic),
ranked AS (
  SELECT k.topic, k.key, k.n_records, k.n_records / t.total AS share,
         row_number() OVER (PARTITION BY k.topic ORDER BY k.n_records DESC, k.key ASC) AS rank
  FROM k JOIN t USING (topic) WHERE k.key IS NOT NULL
)
SELECT topic, rank::INTEGER AS rank, decode(key) AS key, n_records, share FROM ranked WHERE rank <= 10
