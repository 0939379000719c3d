SELECT id, has_account, match_precision_float, match_precision_double, account_level, last_visited, amount_payed, registration_date,
       fingertips, friends_ids, preferences, personal_record, country_code, group_id
FROM profile_batches
