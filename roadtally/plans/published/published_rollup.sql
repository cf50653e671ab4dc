WITH grains AS (
    SELECT 'hour' AS grain, date_trunc('hour', date_time) AS period_start, name, total FROM distinct_records
    UNION ALL SELECT 'day', date_trunc('day', date_time), name, total FROM distinct_records
    UNION ALL SELECT 'name', NULL, name, total FROM distinct_records
    UNION ALL SELECT 'all', NULL, NULL, total FROM distinct_records
)
SELECT grain, period_start, name, sum(total)::BIGINT AS total, count(*) AS records, max(total) AS peak
FROM grains
GROUP BY grain, period_start, name
