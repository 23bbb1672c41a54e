-- Each document's base measures, the lines that it shares with many texts of its source, and its verdict.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc, source, md5(body) AS text_id, line, len(line_words) AS size,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalized
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words
        FROM (SELECT doc, source, body, unnest(string_split(body, chr(10))) AS line FROM docs)
    )
    WHERE size > 0
), judged AS (
    SELECT *, count(DISTINCT text_id) OVER (PARTITION BY source, normalized)
                  > greatest(10, 0.005 * count(DISTINCT text_id) OVER (PARTITION BY source))
              OR (size >= 3 AND count(DISTINCT text_id) OVER (PARTITION BY source, normalized) > 100) AS removed
    FROM lines
), line_totals AS (
    SELECT doc, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (removed) AS removed_lines, sum(size) FILTER (removed) AS removed_words
    FROM judged GROUP BY doc
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), repeated AS (
    SELECT doc, place
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM placed
    )
    WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc, run) > 1
), covered AS (
    SELECT doc, count(DISTINCT covered_place) AS repeats
    FROM (SELECT doc, unnest(range(place, place + 5)) AS covered_place FROM repeated) GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN line_totals USING (doc) LEFT JOIN covered USING (doc)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.2 * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM measured
