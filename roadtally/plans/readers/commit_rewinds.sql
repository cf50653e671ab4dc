WITH rewinds AS (
    SELECT commit_id, group_id, topic, partition_id, committed_at, next_offset,
        lag(next_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id) AS previous_offset
    FROM commits
    WHERE next_offset IS NOT NULL
    QUALIFY next_offset < previous_offset
)
SELECT *, (
    SELECT count(*) FROM distinct_messages m
    WHERE m.topic = r.topic AND m.partition_id = r.partition_id
        AND m.msg_offset >= r.next_offset AND m.msg_offset < r.previous_offset
) AS replayed
FROM rewinds r
