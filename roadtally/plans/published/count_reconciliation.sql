WITH recount AS (
    SELECT arrival_day AS count_day, name, count(*) AS total FROM distinct_messages WHERE name IS NOT NULL GROUP BY ALL
),
sent AS (SELECT date_time::DATE AS count_day, name, sum(total)::BIGINT AS total FROM distinct_records GROUP BY ALL)
SELECT count_day, name, coalesce(recount.total, 0) AS recounted, coalesce(sent.total, 0) AS published,
    published - recounted AS difference
FROM recount FULL JOIN sent USING (count_day, name)
WHERE count_day IN (SELECT arrival_day FROM car_rows)
