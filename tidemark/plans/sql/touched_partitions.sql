WITH uniq AS (
  SELECT * FROM profile_batches
  QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY src_partition, src_offset, group_id NULLS FIRST) = 1)
SELECT batch_id, group_id, count(*) AS n_rows FROM uniq GROUP BY 1, 2
