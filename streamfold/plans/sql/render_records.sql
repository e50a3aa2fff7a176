-- One display line per message record: coordinates, key, UTC time to the second and raw value.
SELECT partition, "offset",
       'partition=' || partition || ' offset=' || "offset" || ' key=' || coalesce(decode(key), '')
       || ' time=' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || ' value=' || decode(value) AS line
FROM (SELECT DISTINCT * FROM chat_records WHERE topic = 'messages')
