-- Each folder's days without a well-named workbook, within the range that any folder delivered for.
WITH files AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           TRY_CAST(regexp_extract(file_path, '(^|/)deals_(\d{4}-\d\d-\d\d)\.xlsx$', 2) AS DATE) AS day
    FROM deal_workbooks
), expected AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_date FROM files
)
SELECT folder, missing_date,
       (SELECT max(day) FROM files WHERE files.folder = folders.folder AND day < missing_date) AS last_delivered
FROM (SELECT DISTINCT folder FROM files) AS folders, expected
WHERE NOT EXISTS (SELECT * FROM files WHERE files.folder = folders.folder AND day = missing_date)
