WITH d AS (
  SELECT topic, "partition", "offset",
         "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap
  FROM profile_log)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_messages, count(*) FILTER (WHERE gap > 0) AS n_gaps,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       coalesce(max(gap) FILTER (WHERE gap > 0), 0) AS largest_gap
FROM d GROUP BY 1, 2
