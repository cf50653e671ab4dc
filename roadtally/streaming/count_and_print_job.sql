SELECT interval_start,
    (row_number() OVER (PARTITION BY interval_start ORDER BY count(*) DESC, name))::INTEGER AS place,
    name,
    count(*)::INTEGER AS total,
    concat('(', name, ',', count(*), ')') AS line,
    count(*) OVER (PARTITION BY interval_start) > 10 AS has_more
FROM named_rows
GROUP BY interval_start, name
QUALIFY place <= 10
