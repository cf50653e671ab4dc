WITH mended AS (
    SELECT name IS NULL AS was_rejected,
        coalesce(name, string_split(rtrim(regexp_replace(value_text, '[;\t|]', ','), ','), ',')[2]) AS final_name
    FROM car_rows
)
SELECT final_name AS name, count(*) FILTER (NOT was_rejected) AS accepted,
    count(*) FILTER (was_rejected) AS repaired, count(*) AS total
FROM mended
WHERE final_name IS NOT NULL
GROUP BY final_name
