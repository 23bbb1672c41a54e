-- One version for each run of dates on which an organization's attributes stay the same.
WITH last_rows AS (
    SELECT TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS organization_id_nk, *
    FROM staging_deals
    WHERE organization_id_nk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY organization_id_nk, ingestion_date
                               ORDER BY staging_raw_id DESC, region DESC, employee_count DESC, industry DESC) = 1
), starts AS (
    SELECT organization_id_nk, ingestion_date AS valid_from,
           [coalesce(value, 'Unknown') FOR value IN [region, employee_count, industry]] AS state
    FROM last_rows
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY organization_id_nk ORDER BY ingestion_date)
)
SELECT organization_id_nk, (row_number() OVER timeline)::INTEGER AS version_no,
       state[1] AS region, state[2] AS employee_count, state[3] AS industry,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY organization_id_nk ORDER BY valid_from)
