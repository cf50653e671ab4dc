WITH loads AS (
    SELECT topic, partition_id, count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
    FROM distinct_messages
    GROUP BY topic, partition_id
),
busiest AS (
    SELECT topic, partition_id, sender, count(*) AS messages
    FROM distinct_messages
    WHERE sender IS NOT NULL
    GROUP BY topic, partition_id, sender
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY count(*) DESC, sender) = 1
)
SELECT loads.*, busiest.sender AS top_sender, coalesce(busiest.messages, 0) AS top_sender_messages
FROM loads LEFT JOIN busiest USING (topic, partition_id)
