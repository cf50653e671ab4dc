WITH latest AS (SELECT max(ts) AS ts FROM (SELECT ts FROM car_rows UNION ALL SELECT committed_at FROM commits)),
marks AS (
    SELECT group_id, topic, partition_id, unnest(generate_series(
        date_trunc('hour', min(committed_at)), (SELECT ts FROM latest) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS mark_ts
    FROM commits
    GROUP BY group_id, topic, partition_id
),
positions AS (
    SELECT group_id, topic, partition_id, mark_ts, arg_max_null(next_offset, commit_id) AS next_offset
    FROM marks JOIN commits USING (group_id, topic, partition_id)
    WHERE committed_at <= mark_ts
    GROUP BY ALL
),
ends AS (
    SELECT topic, partition_id, mark_ts, max(msg_offset) + 1 AS end_offset
    FROM (SELECT DISTINCT topic, partition_id, mark_ts FROM marks) JOIN car_rows USING (topic, partition_id)
    WHERE ts <= mark_ts
    GROUP BY ALL
)
SELECT positions.*, end_offset,
    CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag
FROM positions LEFT JOIN ends USING (topic, partition_id, mark_ts)
