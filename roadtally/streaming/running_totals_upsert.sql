SELECT name, count(*) AS total, min(ts) AS first_seen, max(ts) AS last_seen FROM named_rows GROUP BY name
