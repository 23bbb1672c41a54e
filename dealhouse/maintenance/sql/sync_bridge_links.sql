-- The differences between the bridge and the latest staged product list of each stored deal.
WITH lists AS (
    SELECT deal_id_sk_pk AS deal_id_fk,
           first(product_name ORDER BY ingestion_date DESC, staging_raw_id DESC, product_name DESC) AS product_name
    FROM staging_deals JOIN fact_deals ON deal_id = deal_id_nk
    WHERE product_name IS NOT NULL
    GROUP BY deal_id_sk_pk
), wanted AS (
    SELECT deal_id_fk, product_sk_pk AS product_id_fk
    FROM (SELECT deal_id_fk, unnest(string_split(product_name, ',')) AS item FROM lists)
    JOIN dim_products ON product = regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
), held AS (
    SELECT deal_id_fk, product_id_fk FROM bridge_deal_product SEMI JOIN lists USING (deal_id_fk)
)
SELECT *, 'add' AS action FROM (SELECT * FROM wanted EXCEPT SELECT * FROM held)
UNION ALL
SELECT *, 'remove' FROM (SELECT * FROM held EXCEPT SELECT * FROM wanted)
