WITH host_texts AS (
    SELECT *, row_number() OVER (ORDER BY source, text) AS text_no,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
),
text_lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT text_no, source, unnest(string_split(text, chr(10))) AS line FROM host_texts)
),
counted_lines AS (
    SELECT *, count(DISTINCT text_no) OVER (PARTITION BY source, normal)
        > greatest(5, 0.01 * count(DISTINCT text_no) OVER (PARTITION BY source)) AS is_boilerplate
    FROM text_lines WHERE len(normal) > 0
),
line_counts AS (
    SELECT text_no, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (is_boilerplate) AS removed_lines,
        sum(len(normal)) FILTER (is_boilerplate) AS removed_words
    FROM counted_lines GROUP BY text_no
),
triples AS (
    SELECT text_no, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM host_texts)
    WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
),
repeat_counts AS (
    SELECT text_no, count(DISTINCT place + step) AS repeat_words
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY text_no, triple) > 1),
        range(3) steps(step)
    GROUP BY text_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(t.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t.text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    base_failed,
    NOT base_failed AND NOT depleted AS kept,
    coalesce(removed_lines, 0)::INTEGER AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words,
    depleted
FROM documents d
JOIN (
    SELECT *, len(words) < 50 OR 2 * coalesce(repeat_words, 0) > len(words) AS base_failed,
        coalesce(len(words) - removed_words < 30 OR 2 * removed_words > len(words), false) AS depleted
    FROM host_texts LEFT JOIN line_counts USING (text_no) LEFT JOIN repeat_counts USING (text_no)
) t ON d.source IS NOT DISTINCT FROM t.source AND coalesce(d.text, '') = t.text
