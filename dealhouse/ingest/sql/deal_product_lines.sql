-- One line per item of each staged product list.
SELECT ingestion_date, staging_raw_id, deal_id, item_no::INTEGER AS item_no,
       regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product
FROM (
    SELECT *, unnest(string_split(product_name, ',')) AS item,
           generate_subscripts(string_split(product_name, ','), 1) AS item_no
    FROM staging_deals
)
