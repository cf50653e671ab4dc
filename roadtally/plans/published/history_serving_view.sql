SELECT arrival_day AS count_day, name, count(*) AS total, 'recount' AS origin
FROM distinct_messages
WHERE name IS NOT NULL
GROUP BY count_day, name
UNION ALL
SELECT date_time::DATE AS count_day, name, sum(total)::BIGINT, 'published'
FROM distinct_records
WHERE date_time < (SELECT coalesce(min(arrival_day), 'infinity') FROM car_rows)
GROUP BY count_day, name
