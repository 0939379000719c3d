WITH v AS (
  SELECT group_id, min(CAST(partition_version AS INTEGER)) AS v FROM stored_profiles GROUP BY group_id)
SELECT s.id, s.amount_payed, s.group_id, CAST(s.partition_version AS INTEGER) AS partition_version
FROM stored_profiles s JOIN v ON s.group_id IS NOT DISTINCT FROM v.group_id
  AND CAST(s.partition_version AS INTEGER) = v.v
