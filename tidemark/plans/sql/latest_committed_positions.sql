SELECT consumer_group, topic, "partition", next_offset, committed_at,
       count(*) OVER (PARTITION BY consumer_group, topic, "partition") AS n_commits
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                           ORDER BY committed_at DESC, commit_id DESC) = 1
