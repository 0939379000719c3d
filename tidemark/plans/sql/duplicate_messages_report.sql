WITH m AS (
  SELECT topic, "partition", "offset",
         row_number() OVER (PARTITION BY topic, "partition", "key", value ORDER BY "offset") - 1 AS copies_before,
         min("offset") OVER (PARTITION BY topic, "partition", "key", value) AS first_offset
  FROM profile_log WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", first_offset, copies_before FROM m WHERE copies_before > 0
