SELECT event_time::DATE AS event_day, name,
    nullif(count(*) FILTER (arrival_day < (SELECT max(arrival_day) FROM car_rows)), 0) AS total_before,
    count(*) AS total,
    CASE WHEN total_before IS NULL THEN 'inserted' WHEN total_before < total THEN 'updated' ELSE 'unchanged' END
        AS outcome
FROM timed_rows
GROUP BY event_day, name
