SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT)
            - CASE WHEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) >= 2147483648 THEN 4294967296 ELSE 0 END
            AS INTEGER) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN CAST(octet_length(value) - 5 AS INTEGER) END AS body_length
FROM profile_log WHERE value IS NOT NULL
