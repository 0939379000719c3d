SELECT topic, "partition", "offset", friends_ids, preferences, NULL AS tags, NULL AS scores FROM decoded_profiles
UNION ALL SELECT topic, "partition", "offset", NULL, NULL, tags, scores FROM decoded_accounts
