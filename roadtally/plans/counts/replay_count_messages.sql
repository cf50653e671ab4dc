WITH counts AS (
    SELECT strftime(interval_start + INTERVAL 30 SECOND, '%Y-%m-%d %H:%M:%S') AS date_time, name, count(*) AS total
    FROM named_rows
    GROUP BY interval_start, name
)
SELECT date_time, name, concat('{"name":"', array_to_string([
    CASE WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
        WHEN unicode(c) < 32 OR unicode(c) IN (8232, 8233) OR c IN ('<', '>', '&', '=', chr(39))
            THEN '\u' || printf('%04x', unicode(c))
        ELSE c
    END FOR c IN regexp_extract_all(name, '(?s).')], ''),
    '","total":', total, ',"date_time":"', date_time, '"}') AS value_text
FROM counts
