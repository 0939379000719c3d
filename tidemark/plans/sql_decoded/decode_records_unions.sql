SELECT topic, "partition", "offset", personal_record, NULL AS method, NULL AS note FROM decoded_profiles
UNION ALL SELECT topic, "partition", "offset", NULL, method, note FROM decoded_accounts
