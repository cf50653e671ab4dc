WITH judged AS (
    SELECT name, coalesce(ts <= lag(ts) OVER series + INTERVAL 60 SECOND, false) AS is_resend
    FROM distinct_messages
    WHERE name IS NOT NULL
    WINDOW series AS (PARTITION BY topic, msg_key, msg_value ORDER BY ts, partition_id, msg_offset)
)
SELECT name, count(*) FILTER (NOT is_resend) AS total, count(*) FILTER (is_resend) AS resends
FROM judged
GROUP BY name
