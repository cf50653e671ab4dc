WITH marked AS (
    SELECT sender, ts, name, ts > lag(ts) OVER (PARTITION BY sender ORDER BY ts) + INTERVAL 5 MINUTE AS after_pause
    FROM car_rows
    WHERE sender IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender ORDER BY ts) AS session FROM marked)
SELECT sender, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages, count(name) AS named
FROM numbered
GROUP BY sender, session
