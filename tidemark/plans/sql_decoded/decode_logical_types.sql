SELECT topic, "partition", "offset", last_visited, amount_payed, registration_date, NULL AS occurred_at, NULL AS amount FROM decoded_profiles
UNION ALL SELECT topic, "partition", "offset", NULL, NULL, NULL, occurred_at, amount FROM decoded_accounts
