WITH reg AS (
  SELECT CASE WHEN regexp_extract(partition_spec, 'group_id=([^/]*)', 1) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
              ELSE CAST(regexp_extract(partition_spec, 'group_id=([^/]*)', 1) AS INTEGER) END AS group_id,
         CAST(regexp_extract(partition_spec, 'partition_version=([^/]*)', 1) AS INTEGER) AS v
  FROM registered_partitions),
top AS (SELECT group_id, max(v) AS v, count(DISTINCT v) AS n_reg FROM reg GROUP BY group_id),
live AS (
  SELECT s.* REPLACE (CAST(s.partition_version AS INTEGER) AS partition_version)
  FROM stored_profiles s JOIN top t
    ON s.group_id IS NOT DISTINCT FROM t.group_id AND CAST(s.partition_version AS INTEGER) = t.v),
uniq AS (
  SELECT * FROM profile_batches
  QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY src_partition, src_offset, group_id NULLS FIRST) = 1),
cand AS (
  SELECT u.* FROM uniq u WHERE NOT EXISTS (
    SELECT 1 FROM live l WHERE l.group_id IS NOT DISTINCT FROM u.group_id AND l.id IS NOT DISTINCT FROM u.id)),
firsts AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY group_id, id ORDER BY batch_id) = 1),
start AS (SELECT group_id, max(partition_version) AS v, count(*) AS n, coalesce(sum(id), 0) AS s FROM live GROUP BY 1),
adds AS (SELECT group_id, count(DISTINCT batch_id) AS k, count(*) AS n, coalesce(sum(id), 0) AS s FROM firsts GROUP BY 1),
touch AS (SELECT group_id, count(DISTINCT batch_id) AS t FROM uniq GROUP BY 1),
groups AS (SELECT group_id FROM start UNION SELECT group_id FROM adds)
SELECT g.group_id, CAST(coalesce(st.v, 0) + coalesce(a.k, 0) AS INTEGER) AS partition_version,
       coalesce(st.n, 0) + coalesce(a.n, 0) AS n_rows,
       CAST(coalesce(st.s, 0) + coalesce(a.s, 0) AS DECIMAL(38,0)) AS id_sum,
       CAST(coalesce(t.t, 0) AS INTEGER) AS n_batches_touching
FROM groups g
LEFT JOIN start st ON st.group_id IS NOT DISTINCT FROM g.group_id
LEFT JOIN adds a ON a.group_id IS NOT DISTINCT FROM g.group_id
LEFT JOIN touch t ON t.group_id IS NOT DISTINCT FROM g.group_id
