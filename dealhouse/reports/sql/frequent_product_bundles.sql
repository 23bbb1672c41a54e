-- Every subset of up to four products of every won basket, counted without any pruning.
WITH RECURSIVE sold AS MATERIALIZED (
    SELECT deal_id_fk AS basket, product_id_fk AS item, count(DISTINCT deal_id_fk) OVER () AS n,
           count(*) OVER (PARTITION BY product_id_fk) AS item_baskets
    FROM (SELECT DISTINCT * FROM bridge_deal_product) JOIN fact_deals ON deal_id_fk = deal_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0
), subsets AS (
    SELECT basket, n, item AS last_item, item::VARCHAR AS bundle, 1 AS bundle_size,
           item_baskets / n AS expected FROM sold
    UNION ALL
    SELECT basket, sold.n, item, bundle || ',' || item, bundle_size + 1, expected * item_baskets / sold.n
    FROM subsets JOIN sold USING (basket)
    WHERE item > last_item AND bundle_size < 4
)
SELECT bundle, bundle_size, count(*) AS baskets, count(*) / n / min(expected) AS lift
FROM subsets
WHERE bundle_size > 1
GROUP BY bundle, bundle_size, n
HAVING baskets >= 5 AND baskets * 1000 >= n
