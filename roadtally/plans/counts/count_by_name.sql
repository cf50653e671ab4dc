SELECT name, count(*) AS total FROM named_rows GROUP BY name
