WITH calendar AS (
    SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 30 SECOND)) AS interval_start
    FROM car_rows
)
SELECT interval_start, count(name)::INTEGER AS total,
    (sum(count(name)) OVER (ORDER BY interval_start))::BIGINT AS running_total
FROM calendar
LEFT JOIN (SELECT * FROM named_rows WHERE name = 'Quorvane') USING (interval_start)
GROUP BY interval_start
