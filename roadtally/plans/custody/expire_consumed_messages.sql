WITH positions AS (
    SELECT group_id, topic, partition_id, arg_max_null(next_offset, commit_id) AS next_offset FROM commits GROUP BY ALL
),
slowest AS (
    SELECT DISTINCT ON (topic, partition_id) * FROM positions WHERE next_offset IS NOT NULL
    ORDER BY topic, partition_id, next_offset, group_id
),
judged AS (
    SELECT *, ts < max(ts) OVER () - INTERVAL 48 HOUR AS is_old, coalesce(msg_offset < next_offset, true) AS is_read
    FROM distinct_messages LEFT JOIN slowest USING (topic, partition_id)
)
SELECT topic, partition_id,
    count(*) FILTER (is_old AND is_read) AS deleted,
    count(*) - deleted AS kept,
    coalesce(sum(octet_length(msg_value)) FILTER (is_old AND is_read), 0)::BIGINT AS freed_bytes,
    count(*) FILTER (is_old AND NOT is_read) AS held,
    min(group_id) FILTER (is_old AND NOT is_read) AS holding_group
FROM judged
GROUP BY topic, partition_id
