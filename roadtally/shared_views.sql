-- The views that the queries' .sql files build on (DuckDB; see crosscheck.py).
WITH raw_bytes AS (
    SELECT unnest([msg_key, msg_value]) AS bytes FROM car_messages
    UNION
    SELECT unnest([msg_key, msg_value]) FROM count_messages
),
-- Invalid bytes are cut, in hex, into the longest beginnings of UTF-8 sequences and single stray
-- bytes. Each piece that is no whole character becomes U+FFFD.
texts AS (
    SELECT bytes, coalesce(try(decode(bytes)), array_to_string(list_transform(
        regexp_extract_all(hex(bytes),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '[0-7].|[CD].{3}|E.{5}|F.{7}') THEN decode(unhex(piece))
            ELSE chr(65533)
        END), '')) AS text
    FROM raw_bytes
),
split_rows AS (
    SELECT m.*, k.text AS sender, v.text AS value_text, string_split(rtrim(v.text, ','), ',') AS fields
    FROM car_messages m
    LEFT JOIN texts k ON k.bytes = m.msg_key
    LEFT JOIN texts v ON v.bytes = m.msg_value
),
-- Every row of car_messages, copies included, with its fields.
car_rows AS (
    SELECT topic, partition_id, msg_offset, msg_key, msg_value, sender, value_text, fields,
        make_timestamp(epoch_us(msg_ts)) AS ts,
        ts::DATE AS arrival_day,
        time_bucket(INTERVAL 30 SECOND, ts) AS interval_start,
        fields[2] AS name,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND fields[1] >= '0001'
            THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS event_time,
        floor((epoch_us(ts) - epoch_us(event_time)) * 0.001)::BIGINT AS delay_ms
    FROM split_rows
),
named_rows AS (SELECT * FROM car_rows WHERE name IS NOT NULL),
timed_rows AS (SELECT * FROM named_rows WHERE event_time IS NOT NULL),
distinct_messages AS (SELECT DISTINCT * FROM car_rows),
-- DuckDB lowers character by character; dotted capital I and a word's final sigma need more than that.
folded_names AS (
    SELECT name, lower(regexp_replace(
        replace(trim(name, E' \t\r\n'), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'
    )) AS folded
    FROM (SELECT name FROM named_rows UNION SELECT make_name FROM car_makes)
),
known_makes AS (
    SELECT DISTINCT ON (folded) folded, make_id, make_name, maker
    FROM car_makes JOIN folded_names ON name = make_name
    ORDER BY folded, make_id
),
-- DuckDB lets trailing commas, NaN and Infinity pass as JSON; the pattern catches them outside strings.
count_objects AS (
    SELECT m.*, k.text AS key_text,
        CASE WHEN json_valid(v.text) AND regexp_matches(v.text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(v.text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN v.text END AS object
    FROM count_messages m
    LEFT JOIN texts k ON k.bytes = m.msg_key
    LEFT JOIN texts v ON v.bytes = m.msg_value
),
-- Every row of count_messages, with the members that have the right type.
count_rows AS (
    SELECT topic, partition_id, msg_offset, msg_key, msg_value, key_text, object,
        make_timestamp(epoch_us(msg_ts)) AS ts,
        CASE WHEN json_type(object, '$.name') = 'VARCHAR' THEN object ->> '$.name' END AS name,
        CASE WHEN json_type(object, '$.total') = 'UBIGINT'
            THEN nullif(try_cast(object ->> '$.total' AS INTEGER), 0) END AS total,
        object ->> '$.date_time' AS date_time_text,
        CASE WHEN regexp_full_match(date_time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND date_time_text >= '0001'
            THEN try_strptime(date_time_text, '%Y-%m-%d %H:%M:%S') END AS date_time
    FROM count_objects
),
record_rows AS (SELECT * FROM count_rows WHERE name IS NOT NULL AND total IS NOT NULL AND date_time IS NOT NULL),
distinct_records AS (
    SELECT DISTINCT topic, partition_id, msg_key, msg_value, name, total, date_time FROM record_rows
),
sends AS (
    SELECT DISTINCT send_id, topic, message_body, partition_id, msg_offset, error_text,
        make_timestamp(epoch_us(started_at)) AS started,
        floor((epoch_us(completed_at) - epoch_us(started_at)) * 0.001)::BIGINT AS elapsed_ms,
        CASE WHEN completed_at IS NULL THEN 'pending'
            WHEN partition_id IS NULL OR msg_offset IS NULL THEN 'failed'
            ELSE 'confirmed' END AS answer
    FROM send_acks
),
commits AS (SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM offset_commits),
launches AS (
    SELECT run_id, job_kind, group_id, write_topic, interval_sec,
        make_timestamp(epoch_us(started_at)) AS started,
        coalesce(make_timestamp(epoch_us(stopped_at)), 'infinity') AS stopped,
        list_distinct([trim(entry, ' ') FOR entry IN string_split(coalesce(read_topics, ''), ',')
            IF trim(entry, ' ') <> '']) AS topics
    FROM job_runs
),
subscriptions AS (SELECT *, unnest(topics) AS topic FROM launches WHERE interval_sec > 0)
