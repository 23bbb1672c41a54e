-- The wins linked to each product per month, at their full value and at the product's even share of it.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY deal_id_fk) AS deal_links FROM bridge_deal_product
)
SELECT product_id_fk, date_trunc('month', won_time)::DATE AS month, product, count(*) AS wins,
       sum(deal_value)::DECIMAL(28, 2) AS touched_value, sum(deal_value::DOUBLE / deal_links) AS shared_value
FROM links
JOIN fact_deals ON deal_id_fk = deal_id_sk_pk
LEFT JOIN dim_products ON product_id_fk = product_sk_pk
WHERE won_time IS NOT NULL AND deal_value > 0
GROUP BY 1, 2, 3
