WITH ranked AS (
    SELECT arrival_day, name, count(*) AS total,
        row_number() OVER (PARTITION BY arrival_day ORDER BY count(*) DESC, name) AS place,
        count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS share
    FROM named_rows
    GROUP BY arrival_day, name
)
SELECT today.arrival_day, today.place::INTEGER AS place, today.name, today.total, today.share,
    earlier.place AS previous_place, earlier.total AS previous_total
FROM ranked today
LEFT JOIN ranked earlier ON earlier.name = today.name AND earlier.arrival_day = today.arrival_day - 1
WHERE today.place <= 10
