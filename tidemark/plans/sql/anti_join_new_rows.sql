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
batch AS (SELECT * FROM profile_batches WHERE batch_id = (SELECT min(batch_id) FROM profile_batches)),
uniq AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_partition, src_offset, group_id NULLS FIRST) = 1),
fresh AS (
  SELECT u.* FROM uniq u WHERE NOT EXISTS (
    SELECT 1 FROM live l WHERE l.group_id IS NOT DISTINCT FROM u.group_id AND l.id IS NOT DISTINCT FROM u.id))
SELECT id, group_id, src_partition, src_offset FROM fresh
