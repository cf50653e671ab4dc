WITH aged AS (SELECT name, (epoch_us(max(ts) OVER ()) - epoch_us(ts)) / 3600e6 AS hours FROM named_rows)
SELECT name, sum(pow(0.5, hours / 6)) AS score, count(*) AS total FROM aged GROUP BY name
