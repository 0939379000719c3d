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
r1 AS (SELECT topic, "partition", f, e, CASE WHEN n BETWEEN f AND e THEN n ELSE f END AS from_1 FROM x),
r2 AS (SELECT *, from_1 + least(e - from_1, 100) AS until_1 FROM r1)
SELECT topic, "partition", from_1, until_1, until_1 AS from_2, until_1 + least(e - until_1, 100) AS until_2
FROM r2
