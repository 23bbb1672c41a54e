-- The rows of the keys that several ids share, with one new key per id and the deals that staging first gave to it.
WITH sharers AS (
    SELECT (SELECT greatest(max(owner_id_sk_pk), 0) FROM dim_owners) + dense_rank() OVER (
               ORDER BY old_key, owner_id_nk NULLS FIRST, CASE WHEN owner_id_nk IS NULL THEN owner END NULLS FIRST
           ) AS owner_id_sk_pk, *
    FROM (
        SELECT owner_id_sk_pk AS old_key, owner_id_nk, owner FROM dim_owners WHERE owner_id_sk_pk IS NOT NULL
        QUALIFY count(DISTINCT owner_id_nk) OVER (PARTITION BY owner_id_sk_pk) > 1
    )
), first_owners AS (
    SELECT deal_id, TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM staging_deals WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date, staging_raw_id DESC, id DESC) = 1
), moved AS (
    SELECT min(owner_id_sk_pk) AS new_key
    FROM fact_deals
    JOIN first_owners ON deal_id = deal_id_nk
    JOIN sharers ON old_key = owner_id_fk AND owner_id_nk = id
    GROUP BY deal_id_sk_pk
)
SELECT *, (SELECT count(*) FROM moved WHERE new_key = owner_id_sk_pk) AS moved_deals FROM sharers
