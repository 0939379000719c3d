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
touched AS (SELECT DISTINCT group_id FROM profile_batches
            WHERE batch_id = (SELECT min(batch_id) FROM profile_batches))
SELECT g.group_id, CASE WHEN t.v IS NULL THEN 'new' ELSE 'existing' END AS status, t.v AS live_version,
       CAST(coalesce(t.n_reg, 0) AS INTEGER) AS n_registered
FROM touched g LEFT JOIN top t ON g.group_id IS NOT DISTINCT FROM t.group_id
