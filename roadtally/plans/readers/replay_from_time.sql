WITH aged AS (SELECT *, ts < max(ts) OVER () - INTERVAL 36 HOUR AS is_older FROM distinct_messages),
replayed AS (
    SELECT * FROM aged
    QUALIFY msg_offset >= min(msg_offset) FILTER (NOT is_older) OVER (PARTITION BY topic, partition_id)
)
SELECT topic, name, count(*) AS total, count(*) FILTER (is_older) AS older
FROM replayed
WHERE name IS NOT NULL
GROUP BY ALL
