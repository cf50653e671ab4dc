SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, name, count(*) AS total
FROM timed_rows
GROUP BY ALL
