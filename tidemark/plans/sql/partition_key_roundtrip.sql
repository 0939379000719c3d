SELECT CASE WHEN segment = '' THEN NULL ELSE segment END AS segment, count(*) AS n_rows
FROM profile_batches GROUP BY 1
