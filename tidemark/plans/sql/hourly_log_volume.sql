SELECT topic, to_timestamp(floor(epoch(log_time) / 3600) * 3600) AS hour,
       count(*) AS n_messages, CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS n_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_tombstones, count(DISTINCT "partition") AS n_partitions
FROM profile_log GROUP BY 1, 2
