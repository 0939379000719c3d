WITH reg AS (
  SELECT CASE WHEN regexp_extract(partition_spec, 'group_id=([^/]*)', 1) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
              ELSE CAST(regexp_extract(partition_spec, 'group_id=([^/]*)', 1) AS INTEGER) END AS group_id,
         CAST(regexp_extract(partition_spec, 'partition_version=([^/]*)', 1) AS INTEGER) AS v
  FROM registered_partitions),
top AS (SELECT group_id, max(v) AS v FROM reg GROUP BY group_id),
live AS (
  SELECT s.id, s.group_id, CAST(s.partition_version AS INTEGER) AS partition_version
  FROM stored_profiles s JOIN top t
    ON s.group_id IS NOT DISTINCT FROM t.group_id AND CAST(s.partition_version AS INTEGER) = t.v),
bounds AS (
  SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM profile_log GROUP BY 1, 2),
declared AS (SELECT DISTINCT topic, "partition" FROM log_partitions WHERE topic = 'profile-updates'),
latest AS (
  SELECT topic, "partition", next_offset FROM offset_commits
  WHERE consumer_group = 'profile-loader' AND topic = 'profile-updates'
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                             ORDER BY committed_at DESC, commit_id DESC) = 1),
x AS (
  SELECT d.topic, d."partition", coalesce(b.f, 0) AS f, coalesce(b.e, 0) AS e, l.next_offset AS n
  FROM declared d LEFT JOIN bounds b USING (topic, "partition") LEFT JOIN latest l USING (topic, "partition")),
r AS (SELECT topic, "partition", CASE WHEN n BETWEEN f AND e THEN n ELSE f END AS lo, e FROM x),
ranges AS (SELECT topic, "partition", lo, lo + least(e - lo, 100) AS hi FROM r),
slice AS (
  SELECT d.* FROM decoded_profiles d JOIN ranges g ON d.topic = g.topic AND d."partition" = g."partition"
    AND d."offset" >= g.lo AND d."offset" < g.hi),
uniq AS (
  SELECT * FROM slice QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1),
fresh AS (
  SELECT u.* FROM uniq u WHERE NOT EXISTS (
    SELECT 1 FROM live l WHERE l.group_id IS NOT DISTINCT FROM u.group_id AND l.id IS NOT DISTINCT FROM u.id)),
dirty AS (SELECT DISTINCT group_id FROM fresh),
after AS (
  SELECT l.id, l.group_id,
         CASE WHEN EXISTS (SELECT 1 FROM dirty d WHERE d.group_id IS NOT DISTINCT FROM l.group_id)
              THEN l.partition_version + 1 ELSE l.partition_version END AS partition_version
  FROM live l
  UNION ALL
  SELECT f.id, f.group_id, coalesce(t.v, 0) + 1 FROM fresh f LEFT JOIN top t ON f.group_id IS NOT DISTINCT FROM t.group_id)
SELECT group_id, CAST(max(partition_version) AS INTEGER) AS partition_version, count(*) AS n_rows,
       CAST(coalesce(sum(id), 0) AS DECIMAL(38,0)) AS id_sum
FROM after GROUP BY group_id
