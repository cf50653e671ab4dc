SELECT interval_start, topic, partition_id,
    min(msg_offset) AS from_offset,
    max(msg_offset) + 1 AS until_offset,
    count(*) AS row_count,
    count(*) - count(DISTINCT msg_offset) AS repeats,
    count(*) FILTER (name IS NULL) AS nameless,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM car_rows
GROUP BY ALL
