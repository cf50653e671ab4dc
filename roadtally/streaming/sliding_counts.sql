SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, name, count(*) AS total
FROM (SELECT name, interval_start - to_seconds(30 * unnest(range(10))) AS window_start FROM named_rows)
GROUP BY window_start, name
