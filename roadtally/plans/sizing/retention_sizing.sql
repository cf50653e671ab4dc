WITH sized AS (
    SELECT topic, ts, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS bytes,
        unnest([6, 24, 72]) AS retention_hours
    FROM distinct_messages
)
SELECT DISTINCT ON (topic, retention_hours) topic, retention_hours,
    sum(bytes) OVER (
        PARTITION BY topic, retention_hours ORDER BY epoch_us(ts)
        RANGE BETWEEN retention_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW
    )::BIGINT AS peak_bytes,
    ts AS peak_ts
FROM sized
ORDER BY topic, retention_hours, peak_bytes DESC, peak_ts
