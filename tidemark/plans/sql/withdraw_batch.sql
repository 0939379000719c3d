-- The table after all batches but the second: stored rows plus, per group and id, the first batch row that offers it.
WITH reg AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(partition_spec, 'group_id=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS INT) AS group_id,
         max(CAST(regexp_extract(partition_spec, 'partition_version=(\d+)', 1) AS INT)) AS v
  FROM registered_partitions GROUP BY 1),
live AS (
  SELECT s.group_id, s.id, s.amount_payed FROM stored_profiles s
  JOIN reg ON s.group_id IS NOT DISTINCT FROM reg.group_id AND CAST(s.partition_version AS INT) = reg.v),
uniq AS (
  SELECT * FROM profile_batches
  QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY src_partition, src_offset, group_id NULLS FIRST) = 1),
offered AS (
  SELECT u.batch_id, u.group_id, u.id, u.amount_payed FROM uniq u
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.group_id IS NOT DISTINCT FROM u.group_id AND l.id IS NOT DISTINCT FROM u.id)),
faulty AS (SELECT DISTINCT batch_id FROM profile_batches ORDER BY 1 LIMIT 1 OFFSET 1),
with_all AS (SELECT DISTINCT group_id, id FROM offered),
without AS (
  SELECT group_id, id, amount_payed FROM offered WHERE batch_id NOT IN (FROM faulty)
  QUALIFY row_number() OVER (PARTITION BY group_id, id ORDER BY batch_id) = 1),
before AS (
  SELECT group_id, count(*) AS n FROM (SELECT group_id FROM live UNION ALL SELECT group_id FROM with_all) GROUP BY 1),
after AS (
  SELECT group_id, count(*) AS n, sum(CAST(id AS DECIMAL(38,0))) AS id_sum, sum(CAST(amount_payed AS DECIMAL(38,2))) AS amount_sum
  FROM (SELECT group_id, id, amount_payed FROM live UNION ALL FROM without) GROUP BY 1)
SELECT b.group_id, b.n AS n_rows_before, coalesce(a.n, 0) AS n_rows, a.id_sum, a.amount_sum
FROM before b LEFT JOIN after a ON a.group_id IS NOT DISTINCT FROM b.group_id
