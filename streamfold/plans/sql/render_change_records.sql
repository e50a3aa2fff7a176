-- One display line per captured change record; a null value prints as empty text.
SELECT topic, partition, "offset",
       'topic=' || topic || ' partition=' || partition || ' offset=' || "offset"
       || ' key=' || coalesce(decode(key), '') || ' value=' || coalesce(decode(value), '') AS line
FROM (SELECT DISTINCT * FROM cdc_records
      WHERE topic IN ('postgres-cdc.public.users', 'postgres-cdc.public.orders'))
