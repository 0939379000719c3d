WITH reg AS (
  SELECT CASE WHEN regexp_extract(partition_spec, 'group_id=([^/]*)', 1) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
              ELSE CAST(regexp_extract(partition_spec, 'group_id=([^/]*)', 1) AS INTEGER) END AS group_id,
         CAST(regexp_extract(partition_spec, 'partition_version=([^/]*)', 1) AS INTEGER) AS v
  FROM registered_partitions),
top AS (SELECT group_id, max(v) AS v FROM reg GROUP BY group_id),
s AS (
  SELECT s.group_id, CAST(s.partition_version AS INTEGER) AS pv, t.v
  FROM stored_profiles s LEFT JOIN top t ON s.group_id IS NOT DISTINCT FROM t.group_id)
SELECT group_id, CAST(count(DISTINCT pv) AS INTEGER) AS n_versions,
       count(*) FILTER (WHERE v IS NOT NULL AND pv = v) AS n_live,
       count(*) FILTER (WHERE v IS NOT NULL AND pv < v) AS n_older,
       count(*) FILTER (WHERE v IS NOT NULL AND pv > v) AS n_leftover,
       count(*) FILTER (WHERE v IS NULL) AS n_orphan
FROM s GROUP BY group_id
