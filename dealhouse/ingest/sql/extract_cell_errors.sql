-- Every filled number, id or time cell that does not convert.
WITH cells AS (
    UNPIVOT extract_rows ON COLUMNS(* EXCLUDE (file_path, sheet_row)) INTO NAME column_name VALUE raw_value
), converted AS (
    SELECT *,
           TRY_CAST(regexp_extract(raw_value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS whole,
           TRY_CAST(regexp_extract(raw_value, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2)) AS money,
           CASE WHEN regexp_full_match(trim(raw_value, ' '), '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?')
                AND raw_value NOT LIKE '%0000%'
                THEN try_strptime(replace(trim(raw_value, ' '), 'T', ' '),
                                  ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END AS moment
    FROM cells
    WHERE trim(raw_value, ' ') <> ''
)
SELECT file_path, sheet_row, column_name, raw_value,
       CASE WHEN column_name IN ('deal_id', 'product_quantity', 'won_deals', 'lost_deals') AND whole IS NULL
           THEN 'bad_number'
            WHEN column_name IN ('product_amount', 'deal_value') AND money IS NULL THEN 'bad_number'
            WHEN column_name IN ('status_id', 'owner_id', 'organization_id') AND whole IS NULL THEN 'bad_id'
            WHEN column_name IN ('deal_created_date', 'won_time') AND moment IS NULL THEN 'bad_time'
       END AS problem
FROM converted
WHERE problem IS NOT NULL
