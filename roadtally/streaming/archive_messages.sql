SELECT topic, arrival_day, count(*) AS messages, count(*) - count(msg_value) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM distinct_messages
GROUP BY ALL
