-- Pairs of a stored deal and a stored product that staging lists, with the first date that does.
SELECT deal_id_sk_pk AS deal_id_fk, product_sk_pk AS product_id_fk, min(ingestion_date) AS added_on
FROM (SELECT deal_id, ingestion_date, unnest(string_split(product_name, ',')) AS item FROM staging_deals)
JOIN fact_deals ON deal_id = deal_id_nk
JOIN dim_products ON product = regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
GROUP BY 1, 2
