-- Unseen owners with a valid id and a name, as the last such row of their earliest date has them.
WITH named AS (
    SELECT TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS owner_id_nk, *
    FROM staging_deals
    WHERE owner IS NOT NULL
), unseen AS (
    SELECT owner_id_nk, owner, ingestion_date AS added_on
    FROM named ANTI JOIN dim_owners USING (owner_id_nk)
    WHERE owner_id_nk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id_nk ORDER BY ingestion_date, staging_raw_id DESC, owner DESC) = 1
)
SELECT (SELECT greatest(max(owner_id_sk_pk), 0) FROM dim_owners)
           + row_number() OVER (ORDER BY added_on, owner_id_nk) AS owner_id_sk_pk, *
FROM unseen
