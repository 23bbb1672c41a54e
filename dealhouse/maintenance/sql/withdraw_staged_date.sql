-- The facts that change when the largest date is taken back out after all dates were loaded.
WITH withdrawn AS (
    SELECT ingestion_date FROM staging_deals GROUP BY ingestion_date ORDER BY count(*) DESC, ingestion_date LIMIT 1
), staged AS (
    SELECT *, ingestion_date <> (SELECT ingestion_date FROM withdrawn) AS remains,
           row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date, staging_raw_id DESC, product_name DESC,
               product_amount DESC, product_quantity DESC, deal_value DESC, deal_created_date DESC, won_time DESC)
               AS place
    FROM staging_deals WHERE deal_id IS NOT NULL
), facts AS (
    SELECT deal_id_sk_pk, deal_id_nk, deal_value, won_time, false AS brought FROM fact_deals
    UNION ALL
    SELECT (SELECT greatest(max(deal_id_sk_pk), 0) FROM fact_deals)
           + row_number() OVER (ORDER BY ingestion_date, deal_id), deal_id, deal_value, won_time::DATE, NOT remains
    FROM staged ANTI JOIN fact_deals ON deal_id = deal_id_nk WHERE place = 1
), successors AS (
    SELECT * FROM staged WHERE remains QUALIFY place = min(place) OVER (PARTITION BY deal_id)
), afterwards AS (
    SELECT deal_id_sk_pk, deal_id_nk,
           CASE WHEN NOT brought THEN 'unlinked' WHEN deal_id IS NULL THEN 'deleted' ELSE 'rebuilt' END AS action,
           if(brought, successors.deal_value, facts.deal_value) AS deal_value,
           if(brought, successors.won_time::DATE, facts.won_time) AS won_time
    FROM facts LEFT JOIN successors ON deal_id = deal_id_nk
), items AS (
    SELECT deal_id, remains, regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product
    FROM (SELECT deal_id, remains, unnest(string_split(product_name, ',')) AS item FROM staged)
), links AS (
    -- A stored product is known by its key, and one that the load adds by its name.
    SELECT deal_id_sk_pk, bool_or(remains) AS stays
    FROM (
        SELECT deal_id_sk_pk, product_sk_pk, if(product_sk_pk IS NULL, product, NULL) AS new_product, remains
        FROM items JOIN facts ON deal_id = deal_id_nk LEFT JOIN dim_products USING (product)
        UNION ALL
        SELECT deal_id_fk, product_id_fk, NULL, true FROM bridge_deal_product
    )
    GROUP BY deal_id_sk_pk, product_sk_pk, new_product
)
SELECT deal_id_sk_pk, deal_id_nk, action, deal_value, won_time,
       count(stays) FILTER (NOT stays OR action = 'deleted') AS removed_links,
       count(stays) FILTER (stays AND action <> 'deleted') AS product_links
FROM afterwards LEFT JOIN links USING (deal_id_sk_pk)
GROUP BY deal_id_sk_pk, deal_id_nk, action, deal_value, won_time
HAVING action <> 'unlinked' OR removed_links > 0
