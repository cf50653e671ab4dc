SELECT topic, message_body, count(*) AS attempts, min(started) AS first_started,
    last(error_text ORDER BY started, send_id) FILTER (answer = 'failed') AS last_error
FROM sends
WHERE message_body <> ''
GROUP BY topic, message_body
HAVING bool_or(answer = 'failed') AND NOT bool_or(answer = 'confirmed')
