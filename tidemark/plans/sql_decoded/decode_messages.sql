SELECT d.topic, d."partition", d."offset", CAST(('0x' || hex(l.value)[3:10]) AS INT) AS schema_id, d.id, d.has_account, d.group_id,
       d.match_precision_float, d.match_precision_double, d.account_level, d.fingertips, d.country_code
FROM decoded_profiles d JOIN profile_log l ON l.topic = d.topic AND l."partition" = d."partition" AND l."offset" = d."offset"
