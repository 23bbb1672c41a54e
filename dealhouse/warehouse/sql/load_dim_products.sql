-- Listed product names that the dimension lacks, with the first date that lists them.
WITH listed AS (
    SELECT regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product, min(ingestion_date) AS added_on
    FROM (SELECT ingestion_date, unnest(string_split(product_name, ',')) AS item FROM staging_deals)
    GROUP BY product
)
SELECT (SELECT greatest(max(product_sk_pk), 0) FROM dim_products)
           + row_number() OVER (ORDER BY added_on, product) AS product_sk_pk, *
FROM listed ANTI JOIN dim_products USING (product)
