SELECT topic, sender,
    count(*) AS messages,
    count(*) FILTER (name IS NULL) AS nameless,
    count(*) FILTER (name IS NOT NULL AND event_time IS NULL) AS bad_time,
    count(*) FILTER (encode(value_text) <> msg_value) AS bad_bytes,
    quantile_disc(delay_ms, 0.5) FILTER (name IS NOT NULL) AS median_delay_ms
FROM distinct_messages
GROUP BY topic, sender
