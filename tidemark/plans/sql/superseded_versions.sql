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
folders AS (
  SELECT group_id, CAST(partition_version AS INTEGER) AS partition_version, count(*) AS n_rows
  FROM stored_profiles GROUP BY 1, 2)
SELECT f.group_id, f.partition_version,
       CASE WHEN t.v IS NULL THEN 'orphan'
            WHEN EXISTS (SELECT 1 FROM reg r WHERE r.group_id IS NOT DISTINCT FROM f.group_id
                         AND r.v = f.partition_version) THEN 'registered_lower'
            WHEN f.partition_version < t.v THEN 'superseded'
            ELSE 'leftover' END AS status,
       f.n_rows
FROM folders f LEFT JOIN top t ON f.group_id IS NOT DISTINCT FROM t.group_id
WHERE t.v IS NULL OR f.partition_version <> t.v
