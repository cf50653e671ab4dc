SELECT topic, ts::DATE AS arrival_day,
    floor((epoch(date_time) - floor(epoch(ts))) / 900 + 0.5)::BIGINT * 15 AS offset_minutes,
    count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, arrival_day) AS share
FROM record_rows
GROUP BY topic, arrival_day, offset_minutes
