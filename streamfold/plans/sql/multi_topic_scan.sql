-- Records of both captured change topics, tagged with their topic; tombstones keep a null value.
SELECT DISTINCT topic, partition, "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM cdc_records
WHERE topic IN ('postgres-cdc.public.users', 'postgres-cdc.public.orders')
