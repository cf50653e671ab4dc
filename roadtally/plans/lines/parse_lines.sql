SELECT topic, partition_id, msg_offset, fields[1] AS time_text, event_time, name,
    (len(fields) - 2)::INTEGER AS extra_fields
FROM named_rows
