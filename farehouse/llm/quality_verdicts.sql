WITH texts AS (
    SELECT doc_id, source, [text] AS content, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS digest, count(DISTINCT content) OVER (PARTITION BY source) AS host_docs,
                 unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normalised) > greatest(4, 0.01 * host_docs) AS removed
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (removed) AS removed_lines,
           sum(len(words)) FILTER (removed) AS removed_words
    FROM judged_lines GROUP BY doc_id
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_removed_lines,
           coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept, n_removed_lines, n_removed_words
FROM signals
