WITH withdrawn AS (
    SELECT msg_key FROM car_rows WHERE msg_key IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY msg_key) AND msg_value IS NULL
)
SELECT arrival_day, name, count(withdrawn.msg_key) AS erased, count(*) - erased AS total
FROM distinct_messages LEFT JOIN (SELECT DISTINCT * FROM withdrawn) withdrawn USING (msg_key)
WHERE name IS NOT NULL
GROUP BY arrival_day, name
