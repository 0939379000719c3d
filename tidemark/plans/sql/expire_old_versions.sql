WITH reg AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(partition_spec, 'group_id=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS INT) AS group_id,
         max(CAST(regexp_extract(partition_spec, 'partition_version=(\d+)', 1) AS INT)) AS v
  FROM registered_partitions GROUP BY 1),
stored AS (
  SELECT s.group_id, reg.v, CAST(s.partition_version AS INT) AS version, count(*) AS n
  FROM stored_profiles s LEFT JOIN reg ON s.group_id IS NOT DISTINCT FROM reg.group_id GROUP BY ALL)
SELECT group_id, v AS live_version, count(*) FILTER (version IS DISTINCT FROM v) AS n_versions_deleted,
       coalesce(sum(n) FILTER (version IS DISTINCT FROM v), 0) AS n_rows_deleted, coalesce(sum(n) FILTER (version = v), 0) AS n_rows_kept
FROM stored GROUP BY 1, 2
