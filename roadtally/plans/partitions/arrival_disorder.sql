WITH marked AS (
    SELECT topic, partition_id,
        max(epoch_us(ts)) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - epoch_us(ts) AS behind_us
    FROM distinct_messages
)
SELECT topic, partition_id, count(*) AS messages, count(*) FILTER (behind_us > 0) AS out_of_order,
    max(behind_us) // 1000 AS max_behind_ms
FROM marked
GROUP BY topic, partition_id
