-- The typed rows of well-named files in which every filled number cell converts, numbered per file.
WITH typed AS (
    SELECT * REPLACE (
               TRY_CAST(regexp_extract(deal_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS deal_id,
               TRY_CAST(regexp_extract(product_amount, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2))
                   AS product_amount,
               TRY_CAST(regexp_extract(product_quantity, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS product_quantity,
               TRY_CAST(regexp_extract(deal_value, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2))
                   AS deal_value,
               CASE WHEN regexp_full_match(trim(deal_created_date, ' '),
               '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?')
                    AND deal_created_date NOT LIKE '%0000%'
                    THEN try_strptime(replace(trim(deal_created_date, ' '), 'T', ' '),
                                      ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END
                                          AS deal_created_date,
               CASE WHEN regexp_full_match(trim(won_time, ' '),
               '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?')
                    AND won_time NOT LIKE '%0000%'
                    THEN try_strptime(replace(trim(won_time, ' '), 'T', ' '),
                                      ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) END
                                          AS won_time,
               TRY_CAST(regexp_extract(won_deals, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS won_deals,
               TRY_CAST(regexp_extract(lost_deals, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS lost_deals
           ),
           [cells.deal_id, cells.product_amount, cells.product_quantity, cells.deal_value, cells.won_deals,
           cells.lost_deals]
               AS number_cells,
           TRY_CAST(regexp_extract(file_path, '(^|/)deals_(\d{4}-\d\d-\d\d)\.xlsx$', 2) AS DATE) AS ingestion_date
    FROM extract_rows AS cells
)
SELECT * EXCLUDE (sheet_row, number_cells, ingestion_date),
       row_number() OVER (PARTITION BY file_path ORDER BY sheet_row) AS staging_raw_id,
       ingestion_date
FROM typed
WHERE ingestion_date IS NOT NULL
  AND len([cell FOR cell IN number_cells IF trim(cell, ' ') <> ''])
      = list_count([deal_id, product_amount, product_quantity, deal_value, won_deals, lost_deals])
