SELECT name, count(DISTINCT (topic, partition_id, msg_offset)) AS total, count(*) - total AS repeats
FROM named_rows
GROUP BY name
