WITH batches AS (
    SELECT interval_sec, count(*) AS row_count, count(DISTINCT name) AS records
    FROM (SELECT ts, name, unnest([10, 30, 60, 300]) AS interval_sec FROM car_rows)
    GROUP BY interval_sec, time_bucket(to_seconds(interval_sec), ts)
)
SELECT interval_sec, count(*) AS batches, max(row_count) AS peak_rows,
    sum(batches.records)::BIGINT AS records, max(batches.records) AS peak_records
FROM batches
GROUP BY interval_sec
