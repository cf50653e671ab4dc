WITH positions AS (
    SELECT * FROM commits QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_id, topic, partition_id)
),
stored AS (SELECT *, min(msg_offset) OVER (PARTITION BY topic, partition_id) AS oldest FROM distinct_messages)
SELECT group_id, name, count(*) AS total
FROM positions JOIN stored USING (topic, partition_id)
WHERE next_offset BETWEEN oldest AND msg_offset AND name IS NOT NULL
GROUP BY ALL
