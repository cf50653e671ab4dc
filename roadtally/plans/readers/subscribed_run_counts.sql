WITH received AS (
    SELECT run_id, msg_offset, name
    FROM subscriptions JOIN car_rows USING (topic)
    WHERE started <= ts AND ts < stopped
),
checked AS (
    SELECT run_id, len(topics) > 0 AND interval_sec > 0 AS is_valid,
        is_valid AND job_kind = 'count' AND regexp_matches(coalesce(write_topic, ''), '[^\s\v\x85\pZ]') AS publishes
    FROM launches
)
SELECT run_id, is_valid, publishes,
    count(msg_offset) AS messages, count(name) AS named, count(DISTINCT name) AS distinct_names
FROM checked LEFT JOIN received USING (run_id)
GROUP BY ALL
