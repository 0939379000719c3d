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
pairs AS (SELECT DISTINCT id, group_id FROM live WHERE id IS NOT NULL)
SELECT id, CAST(count(*) AS INTEGER) AS n_groups, list(group_id ORDER BY group_id ASC NULLS LAST) AS groups
FROM pairs GROUP BY id HAVING count(*) > 1
