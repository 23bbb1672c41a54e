-- The staged rows that match no dimension member, by date, foreign key and cause.
WITH failures (ingestion_date, foreign_key, cell) AS (
    SELECT ingestion_date, 'organization_sk', organization_id FROM staging_deals ANTI JOIN dim_organizations
        ON organization_id_nk = TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    UNION ALL
    SELECT ingestion_date, 'owner_id_fk', owner_id FROM staging_deals ANTI JOIN dim_owners
        ON owner_id_nk = TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    UNION ALL
    SELECT ingestion_date, 'status_id_fk', status_id FROM staging_deals ANTI JOIN dim_deal_status
        ON status_id_nk = TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    UNION ALL
    SELECT ingestion_date, 'date_fk', deal_created_date::DATE::VARCHAR FROM staging_deals ANTI JOIN dim_date
        ON full_date = deal_created_date::DATE
)
SELECT ingestion_date, foreign_key,
       CASE WHEN coalesce(trim(cell, ' '), '') = '' THEN 'missing'
            WHEN foreign_key = 'date_fk' THEN 'unknown'
            WHEN TRY_CAST(regexp_extract(cell, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NULL THEN 'malformed'
            ELSE 'unknown' END AS cause,
       sum(n)::BIGINT AS staged_rows, first(cell ORDER BY n DESC, cell DESC) AS commonest
FROM (SELECT *, count(*) AS n FROM failures GROUP BY ALL)
GROUP BY ingestion_date, foreign_key, cause
