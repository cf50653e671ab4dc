WITH delays AS (
    SELECT group_id, topic, partition_id, msg_offset,
        floor((epoch_us(min(committed_at) FILTER (next_offset > msg_offset)) - epoch_us(ts)) * 0.001)::BIGINT AS ms
    FROM distinct_messages JOIN commits USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, msg_offset, ts
)
SELECT group_id, topic, count(*) AS messages, count(*) - count(ms) AS uncommitted,
    avg(ms) AS mean_delay_ms, max(ms) AS max_delay_ms
FROM delays
GROUP BY ALL
