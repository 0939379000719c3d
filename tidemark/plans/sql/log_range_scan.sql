WITH bounds AS (
  SELECT topic, "partition", max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
latest AS (
  SELECT topic, "partition", next_offset FROM offset_commits WHERE consumer_group = 'profile-loader'
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
r AS (SELECT l.topic, l."partition", l.next_offset AS f, coalesce(b.e, 0) AS u
      FROM latest l LEFT JOIN bounds b USING (topic, "partition"))
SELECT m.topic, m."partition", m."offset", m."key", m.value, m.log_time
FROM profile_log m JOIN r ON m.topic = r.topic AND m."partition" = r."partition"
  AND m."offset" >= r.f AND m."offset" < r.u
