SELECT query_text
           .regexp_replace('''[^'']*''', '?', 'g')
           .regexp_replace('[0-9]+', '?', 'g')
           .regexp_replace('[ \t\r\n]+', ' ', 'g')
           .trim(' ')
           .regexp_replace('\?([,. ]*\?)+', '?', 'g')
           .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shape,
       count(*) AS runs,
       count(DISTINCT account_id) AS accounts,
       sum(total_elapsed_time)::BIGINT AS total_ms,
       max(total_elapsed_time) AS max_ms,
       sum(bytes_scanned)::BIGINT AS total_bytes
FROM query_history
WHERE query_text IS NOT NULL
GROUP BY shape
