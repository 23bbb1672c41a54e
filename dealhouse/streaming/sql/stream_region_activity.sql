-- Staged rows by their organization's region, in each of the seven weeks that contain their date.
WITH placed AS (
    SELECT won_time, ingestion_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start, known_region
    FROM staging_deals
    LEFT JOIN (
        SELECT organization_id_nk,
               arg_min(region, organization_id_sk_pk) AS known_region FROM dim_organizations GROUP BY 1
    ) ON organization_id_nk = TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
)
SELECT coalesce(known_region, 'Unknown') AS region, period_start, count(*) AS staged_rows, count(won_time) AS won_rows,
       count(*) - count(known_region) AS unmatched_rows
FROM placed
GROUP BY 1, 2
