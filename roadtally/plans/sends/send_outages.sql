WITH answered AS (
    SELECT *, count(*) FILTER (answer = 'confirmed') OVER in_order AS streak,
        lead(started) OVER in_order AS next_started
    FROM sends
    WHERE answer <> 'pending'
    WINDOW in_order AS (PARTITION BY topic ORDER BY started, send_id)
)
SELECT topic, first(send_id ORDER BY started, send_id) AS first_send_id,
    min(started) AS first_failed, max(started) AS last_failed, count(*) AS failures,
    last(next_started ORDER BY started, send_id) AS recovered_at
FROM answered
WHERE answer = 'failed'
GROUP BY topic, streak
HAVING count(*) >= 3
