SELECT topic, partition_id, msg_offset, value_text,
    CASE WHEN value_text IS NULL THEN 'null_value'
        WHEN value_text = '' THEN 'empty_value'
        WHEN NOT contains(value_text, ',') THEN 'no_comma'
        ELSE 'no_name'
    END AS reason
FROM car_rows
WHERE name IS NULL
