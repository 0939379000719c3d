WITH gone AS (
  SELECT TRY_CAST(decode(key) AS BIGINT) AS id, "partition", "offset", log_time FROM profile_log
  WHERE topic = 'profile-updates' AND value IS NULL AND CAST(TRY_CAST(decode(key) AS BIGINT) AS VARCHAR) = decode(key)),
moments AS (
  SELECT id, "partition", "offset", log_time, group_id, account_level, last_visited, amount_payed, country_code, email, segment, true AS stated
  FROM decoded_states WHERE id IS NOT NULL
  UNION ALL SELECT id, "partition", "offset", log_time, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false FROM gone)
SELECT * EXCLUDE (stated), count(*) FILTER (stated) OVER (PARTITION BY id) AS n_messages FROM moments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time DESC, "partition" DESC, "offset" DESC) = 1 AND stated
