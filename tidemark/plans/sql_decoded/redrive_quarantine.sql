WITH messages AS (
  SELECT d."partition", d."offset", d.id, d.group_id, hex(l.value)[3:10] = '00000066' AS late
  FROM decoded_profiles d JOIN profile_log l ON l.topic = d.topic AND l."partition" = d."partition" AND l."offset" = d."offset"),
first AS (
  SELECT group_id, id, late FROM messages QUALIFY row_number() OVER (PARTITION BY late, id ORDER BY "partition", "offset") = 1),
added AS (
  SELECT * FROM first f WHERE NOT late OR NOT EXISTS (
    SELECT 1 FROM first e WHERE NOT e.late AND e.group_id IS NOT DISTINCT FROM f.group_id AND e.id IS NOT DISTINCT FROM f.id))
SELECT group_id, CAST(count(DISTINCT late) AS INT) AS partition_version, count(*) AS n_rows,
       CAST(coalesce(sum(id), 0) AS DECIMAL(38,0)) AS id_sum, count(*) FILTER (late) AS n_redriven
FROM added GROUP BY group_id
