-- Nulls, distinct values, blanks and the longest text of each extract column on each date.
WITH cells AS (
    SELECT *, column_name NOT IN ('deal_id', 'product_amount', 'product_quantity', 'deal_value', 'deal_created_date',
                                  'won_time', 'won_deals', 'lost_deals') AS is_text
    FROM (SELECT ingestion_date, COLUMNS(* EXCLUDE (staging_raw_id, ingestion_date))::VARCHAR FROM staging_deals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
)
SELECT ingestion_date, column_name, count(*) AS staged_rows, count(*) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_rows,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM cells
GROUP BY ingestion_date, column_name, is_text
