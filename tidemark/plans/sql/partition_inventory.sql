WITH declared AS (SELECT DISTINCT topic, "partition", true AS declared FROM log_partitions),
held AS (
  SELECT topic, "partition", count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_tombstones,
         min("offset") AS first_offset, max("offset") + 1 AS log_end
  FROM profile_log GROUP BY 1, 2)
SELECT coalesce(d.topic, h.topic) AS topic, coalesce(d."partition", h."partition") AS "partition",
       coalesce(d.declared, false) AS declared, coalesce(h.n_messages, 0) AS n_messages,
       coalesce(h.n_tombstones, 0) AS n_tombstones, h.first_offset, coalesce(h.log_end, 0) AS log_end
FROM declared d FULL OUTER JOIN held h ON d.topic = h.topic AND d."partition" = h."partition"
