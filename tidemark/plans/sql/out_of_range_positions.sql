WITH bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
latest AS (
  SELECT 'commit' AS source, CAST(NULL AS BIGINT) AS request_id, consumer_group, topic, "partition",
         next_offset AS requested FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
c AS (
  SELECT * FROM latest
  UNION ALL
  SELECT 'replay', request_id, consumer_group, topic, "partition", start_offset FROM replay_requests),
x AS (
  SELECT c.*, coalesce(b.f, 0) AS first_offset, coalesce(b.e, 0) AS log_end
  FROM c LEFT JOIN bounds b USING (topic, "partition"))
SELECT source, request_id, consumer_group, topic, "partition", requested, first_offset, log_end,
       first_offset AS resolved
FROM x WHERE requested < first_offset OR requested > log_end
