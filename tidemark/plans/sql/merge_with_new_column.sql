WITH reg AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(partition_spec, 'group_id=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS INT) AS group_id,
         max(CAST(regexp_extract(partition_spec, 'partition_version=(\d+)', 1) AS INT)) AS v
  FROM registered_partitions GROUP BY 1),
live AS (
  SELECT s.*, reg.v FROM stored_profiles s
  JOIN reg ON s.group_id IS NOT DISTINCT FROM reg.group_id AND CAST(s.partition_version AS INT) = reg.v),
uniq AS (
  SELECT * FROM profile_batches
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, src_partition, src_offset, group_id NULLS FIRST) = 1),
fresh AS (
  SELECT u.* FROM uniq u
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.group_id IS NOT DISTINCT FROM u.group_id AND l.id IS NOT DISTINCT FROM u.id)),
content AS (
  SELECT id, group_id, NULL AS segment, amount_payed, registration_date, country_code FROM live
  UNION ALL SELECT id, group_id, segment, amount_payed, registration_date, country_code FROM fresh)
SELECT c.id, c.group_id,
       coalesce((SELECT v FROM reg WHERE reg.group_id IS NOT DISTINCT FROM c.group_id), 0)
       + CAST(EXISTS (SELECT 1 FROM fresh f WHERE f.group_id IS NOT DISTINCT FROM c.group_id) AS INT) AS partition_version,
       c.segment, c.amount_payed, c.registration_date, c.country_code
FROM content c
