WITH reg AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(partition_spec, 'group_id=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS INT) AS group_id,
         max(CAST(regexp_extract(partition_spec, 'partition_version=(\d+)', 1) AS INT)) AS v
  FROM registered_partitions GROUP BY 1),
gone AS (
  SELECT DISTINCT TRY_CAST(decode(key) AS BIGINT) AS id FROM profile_log
  WHERE topic = 'profile-updates' AND value IS NULL AND CAST(TRY_CAST(decode(key) AS BIGINT) AS VARCHAR) = decode(key)),
sizes AS (
  SELECT s.group_id, any_value(reg.v) AS v,
         count(*) FILTER (CAST(s.partition_version AS INT) = reg.v) AS n_live,
         count(*) FILTER (CAST(s.partition_version AS INT) = reg.v AND s.id IN (FROM gone)) AS n_erased,
         count(*) FILTER (CAST(s.partition_version AS INT) IS DISTINCT FROM reg.v AND s.id IN (FROM gone)) AS n_erased_old
  FROM stored_profiles s LEFT JOIN reg ON s.group_id IS NOT DISTINCT FROM reg.group_id GROUP BY 1)
SELECT group_id, CASE WHEN n_live > n_erased THEN v + CAST(n_erased > 0 AS INT) WHEN n_erased = 0 THEN v END AS partition_version,
       n_live - n_erased AS n_rows, n_erased, n_erased_old
FROM sizes
