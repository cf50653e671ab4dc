WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, name, count(*) AS total FROM named_rows GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.total), 0)::BIGINT FROM counts earlier
        WHERE earlier.name = c.name
            AND earlier.window_start >= c.window_start - INTERVAL 1 HOUR AND earlier.window_start < c.window_start
    ) AS hour_before
    FROM counts c
    WHERE total >= 20
)
SELECT * FROM compared WHERE total > 5 * hour_before / 12
