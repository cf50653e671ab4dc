SELECT topic, name, total, date_time_text AS date_time
FROM record_rows
QUALIFY row_number() OVER (
    PARTITION BY topic, name ORDER BY date_time_text DESC, ts DESC, partition_id DESC, msg_offset DESC) = 1
