SELECT topic, partition_id, msg_offset, sender AS key_text, value_text,
    coalesce(encode(sender) <> msg_key, false) OR coalesce(encode(value_text) <> msg_value, false) AS damaged
FROM car_rows
