SELECT topic, count(*) FILTER (value_text <> '') AS sent, count(*) - sent AS dropped,
    coalesce(sum(strlen(value_text)), 0)::BIGINT AS bytes_sent
FROM car_rows
GROUP BY topic
