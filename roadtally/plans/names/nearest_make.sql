-- DuckDB measures edits in bytes, so each pair is first respelt with one byte per character.
WITH unknown AS (
    SELECT name, folded, count(*) AS total
    FROM named_rows JOIN folded_names USING (name) ANTI JOIN known_makes USING (folded)
    GROUP BY ALL
),
pairs AS (
    SELECT name, make_id, make_name,
        array_to_string(list_distinct(regexp_extract_all(u.folded || m.folded, '(?s).')), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(u.folded, alphabet, bytes), translate(m.folded, alphabet, bytes))::INTEGER AS distance
    FROM unknown u JOIN known_makes m ON abs(length(u.folded) - length(m.folded)) <= 2
),
closest AS (SELECT DISTINCT ON (name) * FROM pairs WHERE distance <= 2 ORDER BY name, distance, make_id)
SELECT name, total, make_id, make_name, distance FROM unknown LEFT JOIN closest USING (name)
