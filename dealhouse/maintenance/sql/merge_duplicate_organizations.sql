-- The lowest-keyed fact row of each deal, pointing to the lowest-keyed row of its organization.
WITH organizations AS (
    SELECT organization_id_sk_pk, min(organization_id_sk_pk) OVER (PARTITION BY organization_id_nk) AS kept_organization
    FROM dim_organizations WHERE organization_id_nk IS NOT NULL
), deals AS (
    SELECT *, if(deal_id_nk IS NULL, deal_id_sk_pk, min(deal_id_sk_pk) OVER (PARTITION BY deal_id_nk)) AS kept_deal
    FROM fact_deals WHERE deal_id_sk_pk <> -2
), merged AS (
    SELECT kept_deal, count(DISTINCT deal_id_sk_pk) AS merged_rows, count(DISTINCT product_id_fk) AS product_links
    FROM deals LEFT JOIN bridge_deal_product ON deal_id_fk = deal_id_sk_pk
    GROUP BY kept_deal
)
SELECT deal_id_sk_pk, deal_id_nk, coalesce(kept_organization, organization_sk) AS organization_sk, deal_value,
       merged_rows, product_links
FROM fact_deals
JOIN merged ON kept_deal = deal_id_sk_pk
LEFT JOIN organizations ON organization_id_sk_pk = organization_sk
