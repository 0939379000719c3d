WITH reg AS (
  SELECT CASE WHEN regexp_extract(partition_spec, 'group_id=([^/]*)', 1) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
              ELSE CAST(regexp_extract(partition_spec, 'group_id=([^/]*)', 1) AS INTEGER) END AS group_id,
         CAST(regexp_extract(partition_spec, 'partition_version=([^/]*)', 1) AS INTEGER) AS v
  FROM registered_partitions),
top AS (SELECT group_id, max(v) AS v, count(DISTINCT v) AS n_reg FROM reg GROUP BY group_id),
live AS (
  SELECT s.* REPLACE (CAST(s.partition_version AS INTEGER) AS partition_version)
  FROM stored_profiles s JOIN top t
    ON s.group_id IS NOT DISTINCT FROM t.group_id AND CAST(s.partition_version AS INTEGER) = t.v)
SELECT group_id, max(partition_version) AS partition_version, count(*) AS n_rows,
       count(DISTINCT id) AS n_distinct_ids, count(*) FILTER (WHERE id IS NULL) AS n_null_ids,
       CAST(coalesce(sum(id), 0) AS DECIMAL(38,0)) AS id_sum,
       CAST(coalesce(sum(amount_payed), 0) AS DECIMAL(38,2)) AS amount_sum,
       min(last_visited) AS min_last_visited, max(last_visited) AS max_last_visited
FROM live GROUP BY group_id
