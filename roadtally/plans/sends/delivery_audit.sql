WITH stored AS (SELECT DISTINCT topic, partition_id, msg_offset, msg_value FROM count_rows),
counted AS (
    SELECT *, (SELECT count(*) FROM stored WHERE topic = s.topic AND msg_value = encode(s.message_body)) AS copies
    FROM sends s
)
SELECT send_id, topic, answer,
    CASE WHEN answer <> 'confirmed' THEN CASE WHEN copies > 0 THEN 'present' ELSE 'absent' END
        WHEN stored.msg_offset IS NULL THEN 'lost'
        WHEN msg_value = encode(message_body) THEN 'delivered'
        ELSE 'altered'
    END AS verdict,
    copies
FROM counted LEFT JOIN stored USING (topic, partition_id, msg_offset)
