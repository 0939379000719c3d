SELECT batch_id, id, src_partition, src_offset, group_id, amount_payed,
       count(*) OVER (PARTITION BY batch_id, id) AS n_copies
FROM profile_batches
QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY src_partition, src_offset, group_id NULLS FIRST) = 1
