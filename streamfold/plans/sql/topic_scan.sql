-- Every record of the messages topic with key and value as text.
SELECT DISTINCT decode(key) AS key, decode(value) AS value, partition, "offset", "timestamp"
FROM chat_records WHERE topic = 'messages'
