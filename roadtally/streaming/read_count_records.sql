WITH judged AS (
    SELECT *,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'not_object'
            WHEN name IS NULL THEN 'bad_name'
            WHEN total IS NULL THEN 'bad_total'
            WHEN date_time IS NULL THEN 'bad_time'
            ELSE 'ok'
        END AS status
    FROM count_rows
)
SELECT topic, partition_id, msg_offset, status,
    CASE WHEN status = 'ok' THEN name END AS name,
    CASE WHEN status = 'ok' THEN total END AS total,
    CASE WHEN status = 'ok' THEN date_time END AS date_time,
    CASE WHEN regexp_full_match(key_text, '\d{1,13}') THEN epoch_ms(key_text::BIGINT) END AS sent_at
FROM judged
