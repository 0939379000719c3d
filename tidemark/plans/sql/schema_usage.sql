WITH f AS (
  SELECT topic, "partition", "offset", log_time,
         CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT)
            - CASE WHEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) >= 2147483648 THEN 4294967296 ELSE 0 END
            AS INTEGER) AS schema_id
  FROM profile_log WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
SELECT topic, "partition", schema_id, count(*) AS n_messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min(log_time) AS first_log_time, max(log_time) AS last_log_time,
       schema_id IN (SELECT schema_id FROM schema_registry) AS registered
FROM f GROUP BY 1, 2, 3
