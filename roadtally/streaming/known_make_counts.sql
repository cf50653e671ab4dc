SELECT arrival_day, make_id, make_name, maker, count(*) AS total
FROM named_rows JOIN folded_names USING (name) LEFT JOIN known_makes USING (folded)
GROUP BY ALL
