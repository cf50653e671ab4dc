WITH shares AS (
    SELECT topic, sender, partition_id, count(*) AS here FROM distinct_messages WHERE sender IS NOT NULL GROUP BY ALL
)
SELECT topic, sender, count(*) AS partitions, first(partition_id ORDER BY here DESC, partition_id) AS home_partition,
    sum(here)::BIGINT AS messages, (sum(here) - max(here))::BIGINT AS strays
FROM shares
GROUP BY topic, sender
