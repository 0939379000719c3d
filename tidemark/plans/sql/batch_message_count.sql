WITH bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
declared AS (
  SELECT DISTINCT topic, "partition" FROM log_partitions WHERE topic = 'profile-updates'),
latest AS (
  SELECT topic, "partition", next_offset FROM offset_commits
  WHERE consumer_group = 'profile-loader' AND topic = 'profile-updates'
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
x AS (
  SELECT d.topic, d."partition", coalesce(b.f, 0) AS f, coalesce(b.e, 0) AS e, l.next_offset AS n
  FROM declared d LEFT JOIN bounds b USING (topic, "partition") LEFT JOIN latest l USING (topic, "partition")),
r AS (
  SELECT topic, "partition", CASE WHEN n BETWEEN f AND e THEN n ELSE f END AS from_offset, e AS log_end FROM x),
c AS (
  SELECT topic, "partition", from_offset, from_offset + least(log_end - from_offset, 100) AS until_offset, log_end
  FROM r)
SELECT c.topic,
       CAST(sum(until_offset - from_offset) AS BIGINT) AS offset_span,
       CAST(sum(log_end - until_offset) AS BIGINT) AS backlog,
       CAST((SELECT count(*) FROM profile_log m JOIN c c2 ON m.topic = c2.topic AND m."partition" = c2."partition"
             AND m."offset" >= c2.from_offset AND m."offset" < c2.until_offset) AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE log_end > until_offset) AS BIGINT) AS n_capped
FROM c GROUP BY c.topic
