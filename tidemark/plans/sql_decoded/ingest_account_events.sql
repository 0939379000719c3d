WITH bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
declared AS (SELECT DISTINCT topic, "partition" FROM log_partitions WHERE topic = 'account-events'),
latest AS (
  SELECT topic, "partition", next_offset FROM offset_commits
  WHERE consumer_group = 'account-loader' AND topic = 'account-events'
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
x AS (
  SELECT d.topic, d."partition", coalesce(b.f, 0) AS f, coalesce(b.e, 0) AS e, l.next_offset AS n
  FROM declared d LEFT JOIN bounds b USING (topic, "partition") LEFT JOIN latest l USING (topic, "partition")),
ranges AS (SELECT topic, "partition", CASE WHEN n BETWEEN f AND e THEN n ELSE f END AS lo, e AS hi FROM x),
slice AS (
  SELECT a.* FROM decoded_accounts a JOIN ranges g ON a.topic = g.topic AND a."partition" = g."partition"
    AND a."offset" >= g.lo AND a."offset" < g.hi),
uniq AS (
  SELECT * FROM slice QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1)
SELECT kind, 1 AS partition_version, count(*) AS n_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount_sum,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount,
       count(*) FILTER (WHERE method.member0 IS NOT NULL) AS n_card,
       count(*) FILTER (WHERE method.member1 IS NOT NULL) AS n_bank
FROM uniq GROUP BY kind
