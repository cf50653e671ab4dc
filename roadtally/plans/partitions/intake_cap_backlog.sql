-- Every interval is listed, until even the tightest cap has taken all messages.
WITH calendar AS (
    SELECT topic, partition_id, unnest(generate_series(
        min(interval_start), max(interval_start) + to_seconds(count(*) + 30), INTERVAL 30 SECOND)) AS interval_start
    FROM distinct_messages
    GROUP BY topic, partition_id
),
arrivals AS (
    SELECT topic, partition_id, interval_start, count(msg_offset) AS messages, unnest([1, 10, 100]) AS cap_per_sec
    FROM calendar LEFT JOIN distinct_messages USING (topic, partition_id, interval_start)
    GROUP BY topic, partition_id, interval_start
),
balances AS (
    SELECT *, sum(messages - 30 * cap_per_sec) OVER (
        PARTITION BY topic, partition_id, cap_per_sec ORDER BY interval_start)::BIGINT AS balance
    FROM arrivals
),
backlogs AS (
    SELECT *, balance - least(0, min(balance) OVER (
        PARTITION BY topic, partition_id, cap_per_sec ORDER BY interval_start)) AS backlog
    FROM balances
)
SELECT topic, partition_id, cap_per_sec,
    max(backlog) AS peak_backlog,
    first(interval_start ORDER BY backlog DESC, interval_start) FILTER (backlog > 0) AS peak_interval,
    count(*) FILTER (backlog > 0) AS intervals_behind
FROM backlogs
GROUP BY ALL
