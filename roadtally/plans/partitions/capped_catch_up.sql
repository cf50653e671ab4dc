WITH batched AS (
    SELECT name, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1) // 3000 + 1 AS batch_no
    FROM distinct_messages
)
SELECT batch_no, name, count(*)::INTEGER AS total FROM batched WHERE name IS NOT NULL GROUP BY ALL
