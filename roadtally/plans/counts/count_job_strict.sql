WITH failures AS (
    SELECT DISTINCT ON (topic)
        topic, interval_start AS failed_interval, partition_id AS bad_partition_id, msg_offset AS bad_offset
    FROM car_rows
    WHERE name IS NULL
    ORDER BY topic, interval_start, partition_id, msg_offset
),
judged AS (
    SELECT *, coalesce(interval_start < failed_interval, true) AS reached
    FROM car_rows LEFT JOIN failures USING (topic)
)
SELECT topic, failed_interval, bad_partition_id, bad_offset,
    count(DISTINCT (interval_start, name)) FILTER (reached) AS records,
    count(*) FILTER (reached) AS counted,
    count(*) FILTER (NOT reached) AS unprocessed
FROM judged
GROUP BY ALL
