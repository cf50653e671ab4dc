SELECT send_id, CASE answer WHEN 'confirmed' THEN 'out' ELSE 'err' END AS channel, elapsed_ms,
    CASE answer
        WHEN 'confirmed' THEN concat('message(', message_body, ') sent to partition(', partition_id,
            '), offset(', msg_offset, ') in ', elapsed_ms, ' ms')
        ELSE coalesce(error_text, 'null')
    END AS line
FROM sends
WHERE answer <> 'pending'
