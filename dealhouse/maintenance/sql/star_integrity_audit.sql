-- The number of rows that violate each key check; the forecast row takes no part.
WITH deals AS (
    SELECT * FROM fact_deals WHERE deal_id_sk_pk <> -2
), checks (table_name, column_name, rule, violations) AS (
    SELECT 'dim_owners', 'owner_id_sk_pk', 'repeated', count(owner_id_sk_pk) - count(DISTINCT owner_id_sk_pk)
    FROM dim_owners
    UNION ALL
    SELECT 'dim_owners', 'owner_id_nk', 'repeated', count(owner_id_nk) - count(DISTINCT owner_id_nk)
    FROM dim_owners
    UNION ALL
    SELECT 'dim_organizations', 'organization_id_nk', 'repeated',
           count(organization_id_nk) - count(DISTINCT organization_id_nk)
    FROM dim_organizations
    UNION ALL
    SELECT 'dim_deal_status', 'status_id_nk', 'repeated', count(status_id_nk) - count(DISTINCT status_id_nk)
    FROM dim_deal_status
    UNION ALL
    SELECT 'fact_deals', 'deal_id_nk', 'repeated', count(deal_id_nk) - count(DISTINCT deal_id_nk)
    FROM deals
    UNION ALL
    SELECT 'dim_owners', 'owner_id_nk', 'missing', count(*) FROM dim_owners WHERE owner_id_nk IS NULL
    UNION ALL
    SELECT 'dim_organizations', 'organization_id_nk', 'missing',
           count(*) FROM dim_organizations WHERE organization_id_nk IS NULL
    UNION ALL
    SELECT 'dim_deal_status', 'status_id_nk', 'missing', count(*) FROM dim_deal_status WHERE status_id_nk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'deal_id_nk', 'missing', count(*) FROM deals WHERE deal_id_nk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'organization_sk', 'missing', count(*) FROM deals WHERE organization_sk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'owner_id_fk', 'missing', count(*) FROM deals WHERE owner_id_fk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'status_id_fk', 'missing', count(*) FROM deals WHERE status_id_fk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'date_fk', 'missing', count(*) FROM deals WHERE date_fk IS NULL
    UNION ALL
    SELECT 'fact_deals', 'organization_sk', 'unresolved', count(*) FROM deals WHERE organization_sk = -1
    UNION ALL
    SELECT 'fact_deals', 'owner_id_fk', 'unresolved', count(*) FROM deals WHERE owner_id_fk = -1
    UNION ALL
    SELECT 'fact_deals', 'status_id_fk', 'unresolved', count(*) FROM deals WHERE status_id_fk = -1
    UNION ALL
    SELECT 'fact_deals', 'date_fk', 'unresolved', count(*) FROM deals WHERE date_fk = -1
    UNION ALL
    SELECT 'fact_deals', 'organization_sk', 'orphan', count(*)
    FROM deals ANTI JOIN dim_organizations ON organization_sk = organization_id_sk_pk WHERE organization_sk <> -1
    UNION ALL
    SELECT 'fact_deals', 'owner_id_fk', 'orphan', count(*)
    FROM deals ANTI JOIN dim_owners ON owner_id_fk = owner_id_sk_pk WHERE owner_id_fk <> -1
    UNION ALL
    SELECT 'fact_deals', 'status_id_fk', 'orphan', count(*)
    FROM deals ANTI JOIN dim_deal_status ON status_id_fk = status_id_sk_pk WHERE status_id_fk <> -1
    UNION ALL
    SELECT 'fact_deals', 'date_fk', 'orphan', count(*)
    FROM deals ANTI JOIN dim_date ON date_fk = date_sk_pk WHERE date_fk <> -1
    UNION ALL
    SELECT 'bridge_deal_product', 'deal_id_fk', 'orphan', count(*)
    FROM bridge_deal_product ANTI JOIN deals ON deal_id_fk = deal_id_sk_pk WHERE deal_id_fk <> -1
    UNION ALL
    SELECT 'bridge_deal_product', 'product_id_fk', 'orphan', count(*)
    FROM bridge_deal_product ANTI JOIN dim_products ON product_id_fk = product_sk_pk WHERE product_id_fk <> -1
    UNION ALL
    SELECT 'dim_organizations', 'organization_id_sk_pk', 'unused', count(*)
    FROM dim_organizations ANTI JOIN deals ON organization_sk = organization_id_sk_pk
    UNION ALL
    SELECT 'dim_owners', 'owner_id_sk_pk', 'unused', count(*)
    FROM dim_owners ANTI JOIN deals ON owner_id_fk = owner_id_sk_pk
    UNION ALL
    SELECT 'dim_deal_status', 'status_id_sk_pk', 'unused', count(*)
    FROM dim_deal_status ANTI JOIN deals ON status_id_fk = status_id_sk_pk
    UNION ALL
    SELECT 'dim_products', 'product_sk_pk', 'unused', count(*)
    FROM dim_products ANTI JOIN bridge_deal_product ON product_id_fk = product_sk_pk
)
SELECT * FROM checks
