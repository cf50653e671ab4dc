WITH filled AS (SELECT DISTINCT topic, time_bucket(INTERVAL 30 SECOND, ts) AS interval_start FROM count_rows),
gaps AS (
    SELECT topic,
        interval_start + INTERVAL 30 SECOND AS gap_start,
        lead(interval_start) OVER (PARTITION BY topic ORDER BY interval_start) AS gap_end,
        date_diff('second', gap_start, gap_end) // 30 AS missed_batches
    FROM filled
    QUALIFY missed_batches > 0
)
SELECT *, EXISTS (
    SELECT 1 FROM launches
    WHERE job_kind = 'count' AND write_topic = topic AND started <= gap_start AND stopped >= gap_end
) AS job_was_up
FROM gaps
