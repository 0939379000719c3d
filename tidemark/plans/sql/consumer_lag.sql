WITH bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
declared AS (SELECT DISTINCT topic, "partition" FROM log_partitions),
groups AS (SELECT DISTINCT consumer_group, topic FROM offset_commits),
latest AS (
  SELECT consumer_group, topic, "partition", next_offset FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
x AS (
  SELECT g.consumer_group, d.topic, d."partition", coalesce(b.f, 0) AS f, coalesce(b.e, 0) AS e, l.next_offset AS n
  FROM groups g JOIN declared d ON g.topic = d.topic
  LEFT JOIN bounds b ON b.topic = d.topic AND b."partition" = d."partition"
  LEFT JOIN latest l ON l.consumer_group = g.consumer_group AND l.topic = d.topic AND l."partition" = d."partition"),
p AS (SELECT consumer_group, topic, "partition", CASE WHEN n BETWEEN f AND e THEN n ELSE f END AS position,
             e AS log_end FROM x)
SELECT consumer_group, topic, "partition", position, log_end, log_end - position AS lag_offsets,
       (SELECT count(*) FROM profile_log m WHERE m.topic = p.topic AND m."partition" = p."partition"
          AND m."offset" >= p.position) AS lag_messages,
       CAST(ceil((log_end - position) / 100.0) AS BIGINT) AS runs_to_drain
FROM p
