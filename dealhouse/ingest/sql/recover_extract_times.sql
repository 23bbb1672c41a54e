-- Both times of every decoded row, each read by the first format that fits, with that format's number.
WITH cells AS (
    SELECT DISTINCT cell, trim(cell, ' ') AS text
    FROM (SELECT unnest([deal_created_date, won_time]) AS cell FROM extract_rows)
), readings AS (
    SELECT cell, unnest([0, 1, 2, 3, 4]) AS number, unnest([
        CASE WHEN regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?')
             THEN try_strptime(replace(text, 'T', ' '),
                               ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d') THEN try_strptime(text, '%Y-%m-%d %H:%M') END,
        CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(text, '%m/%d/%Y %H:%M') END,
        CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%d/%m/%Y') END,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d') THEN try_strptime(text, '%Y-%m') END
    ]) AS moment
    FROM cells
), times AS (
    SELECT cell, min(number) AS number, arg_min(moment, number) AS moment
    FROM readings WHERE year(moment) > 0 GROUP BY cell
)
SELECT file_path, sheet_row, created.moment AS deal_created_date, won.moment AS won_time,
       created.number AS created_format, won.number AS won_format
FROM extract_rows
LEFT JOIN times AS created ON created.cell = extract_rows.deal_created_date
LEFT JOIN times AS won ON won.cell = extract_rows.won_time
