WITH positions AS (
    SELECT run_id, topic, partition_id, arg_max(next_offset, commit_id) AS next_offset,
        arg_max_null(next_offset, commit_id) IS NULL AS has_expired
    FROM subscriptions JOIN commits USING (group_id, topic)
    WHERE started <= committed_at AND committed_at <= stopped
    GROUP BY ALL
),
received AS (
    SELECT run_id, coalesce(msg_offset >= next_offset, true) AS is_open, has_expired
    FROM subscriptions JOIN distinct_messages USING (topic) LEFT JOIN positions USING (run_id, topic, partition_id)
    WHERE started <= ts AND ts < stopped
)
SELECT run_id, group_id, stop_kind, count(is_open) AS messages, count(*) FILTER (is_open) AS uncommitted,
    count(*) FILTER (has_expired AND NOT is_open) AS expired
FROM job_runs LEFT JOIN received USING (run_id)
WHERE stopped_at IS NOT NULL AND run_id IN (SELECT run_id FROM subscriptions)
GROUP BY ALL
