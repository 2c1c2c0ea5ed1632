WITH numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM numbered WHERE bare <> ''
), runs AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS run
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number) QUALIFY last_line IS NOT NULL
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1)
), marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens
    FROM numbered LEFT JOIN removed USING (doc_id, number)
)
SELECT doc_id, count(gone) AS n_removed_lines, count(*) FILTER (opens) AS n_removed_runs,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''), NULL) AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
