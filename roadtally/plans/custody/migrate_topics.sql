WITH copied AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1 AS new_offset
    FROM distinct_messages
),
positions AS (
    SELECT group_id, topic, partition_id, arg_max_null(next_offset, commit_id) AS old_offset FROM commits GROUP BY ALL
),
translated AS (
    SELECT group_id, topic, partition_id, old_offset, count(msg_offset) AS messages,
        CASE WHEN old_offset >= min(msg_offset) THEN count(*) FILTER (msg_offset < old_offset)
            ELSE count(msg_offset) END AS new_offset
    FROM positions LEFT JOIN distinct_messages USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, old_offset
)
SELECT group_id, topic, partition_id, old_offset, new_offset, messages - new_offset AS unread, ts AS next_ts
FROM translated LEFT JOIN copied USING (topic, partition_id, new_offset)
