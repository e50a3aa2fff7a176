-- Partition 0 of the messages topic from the first offset stamped at or after 2026-03-16 00:00 UTC.
WITH p AS (SELECT DISTINCT * FROM chat_records WHERE topic = 'messages' AND partition = 0)
SELECT "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM p
WHERE "offset" >= (SELECT min("offset") FROM p WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00')
