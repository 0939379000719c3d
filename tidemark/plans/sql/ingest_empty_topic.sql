SELECT DISTINCT topic, "partition", CAST(0 AS BIGINT) AS from_offset, CAST(0 AS BIGINT) AS until_offset,
       CAST(0 AS BIGINT) AS n_rows_written
FROM log_partitions WHERE topic = 'profile-backfill'
