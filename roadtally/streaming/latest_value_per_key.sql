SELECT topic, partition_id, sender AS key_text, msg_offset, ts AS msg_ts, value_text
FROM distinct_messages
WHERE sender IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, sender) AND value_text IS NOT NULL
