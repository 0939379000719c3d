WITH events AS (
  SELECT * FROM decoded_accounts QUALIFY row_number() OVER (PARTITION BY "partition", event_id ORDER BY "offset") = 1)
SELECT e."partition", e.event_id, e.account_id, e.kind, e.occurred_at, e.amount, s.group_id, s.account_level, s.country_code, s.email,
       s.log_time AS profile_time
FROM events e LEFT JOIN decoded_states s ON s.id = e.account_id AND s.log_time <= e.occurred_at
QUALIFY row_number() OVER (PARTITION BY e."partition", e.event_id ORDER BY s.log_time DESC NULLS LAST, s."partition" DESC, s."offset" DESC) = 1
