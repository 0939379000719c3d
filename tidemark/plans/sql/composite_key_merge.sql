WITH rows AS (
  SELECT batch_id, src_partition, src_offset, id, country_code,
         CASE WHEN segment = '' THEN NULL ELSE segment END AS segment
  FROM profile_batches),
uniq AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY batch_id, id
                             ORDER BY src_partition, src_offset, country_code NULLS FIRST, segment NULLS FIRST) = 1),
firsts AS (
  SELECT * FROM uniq QUALIFY row_number() OVER (PARTITION BY country_code, segment, id ORDER BY batch_id) = 1)
SELECT country_code, segment, CAST(count(DISTINCT batch_id) AS INTEGER) AS partition_version, count(*) AS n_rows,
       CAST(coalesce(sum(id), 0) AS DECIMAL(38,0)) AS id_sum
FROM firsts GROUP BY 1, 2
