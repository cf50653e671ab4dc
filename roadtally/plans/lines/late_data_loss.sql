WITH marked AS (
    SELECT topic, event_time, max(least(event_time, ts)) OVER (
        PARTITION BY topic ORDER BY interval_start
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS mark
    FROM timed_rows
)
SELECT topic, allowed_sec, count(*) AS timed_rows,
    count(*) FILTER (event_time < mark - to_seconds(allowed_sec)) AS late_rows
FROM (SELECT *, unnest([30, 600, 3600, 86400]) AS allowed_sec FROM marked)
GROUP BY topic, allowed_sec
