WITH covers AS (
    SELECT group_id, topic, partition_id, msg_offset, count(*) FILTER (started <= ts AND ts < stopped) AS runs
    FROM subscriptions LEFT JOIN distinct_messages USING (topic)
    GROUP BY ALL
)
SELECT group_id, topic, count(msg_offset) AS messages,
    count(msg_offset) FILTER (runs = 0) AS missed, count(msg_offset) FILTER (runs > 1) AS overlapped
FROM covers
GROUP BY ALL
