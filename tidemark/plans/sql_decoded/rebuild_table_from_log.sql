WITH uniq AS (
  SELECT * FROM decoded_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1)
SELECT group_id, 1 AS partition_version, count(*) AS n_rows, CAST(coalesce(sum(id), 0) AS DECIMAL(38,0)) AS id_sum,
       count(DISTINCT id) AS n_distinct_ids
FROM uniq GROUP BY group_id
