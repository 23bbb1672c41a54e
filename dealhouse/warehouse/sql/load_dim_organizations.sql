-- Unseen organizations, built from the rows of their earliest date alone.
WITH identified AS (
    SELECT TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS organization_id_nk, *
    FROM staging_deals
), first_date AS (
    SELECT * FROM identified ANTI JOIN dim_organizations USING (organization_id_nk)
    WHERE organization_id_nk IS NOT NULL
    QUALIFY ingestion_date = min(ingestion_date) OVER (PARTITION BY organization_id_nk)
), unseen AS (
    SELECT organization_id_nk,
           max(coalesce(won_deals, (won_time IS NOT NULL)::BIGINT)) OVER organization AS won_deals,
           max(coalesce(lost_deals, (lost_reason IS NOT NULL)::BIGINT)) OVER organization AS lost_deals,
           region, employee_count, industry, ingestion_date AS added_on
    FROM first_date
    WINDOW organization AS (PARTITION BY organization_id_nk)
    QUALIFY row_number() OVER (
        organization ORDER BY staging_raw_id DESC, region DESC, employee_count DESC, industry DESC) = 1
)
SELECT (SELECT greatest(max(organization_id_sk_pk), 0) FROM dim_organizations)
           + row_number() OVER (ORDER BY added_on, organization_id_nk) AS organization_id_sk_pk,
       * REPLACE (coalesce(region, 'Unknown') AS region, coalesce(employee_count, 'Unknown') AS employee_count,
                  coalesce(industry, 'Unknown') AS industry)
FROM unseen
