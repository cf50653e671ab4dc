SELECT sender, ts AS silent_from, lead(ts) OVER (PARTITION BY sender ORDER BY ts) AS silent_until
FROM car_rows
WHERE sender IS NOT NULL
QUALIFY coalesce(silent_until, (SELECT max(ts) FROM car_rows)) > silent_from + INTERVAL 6 HOUR
