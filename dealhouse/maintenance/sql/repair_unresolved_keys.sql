-- Fact rows with a null or -1 key that the calendar or the deal's latest known staged id resolves.
WITH members (kind, id, member_key) AS (
    SELECT 'organization_id', organization_id_nk, organization_id_sk_pk FROM dim_organizations
    UNION ALL SELECT 'owner_id', owner_id_nk, owner_id_sk_pk FROM dim_owners
    UNION ALL SELECT 'status_id', status_id_nk, status_id_sk_pk FROM dim_deal_status
), found AS (
    SELECT deal_id, kind,
           first(member_key ORDER BY ingestion_date DESC, staging_raw_id DESC, id DESC, member_key) AS member_key
    FROM (UNPIVOT staging_deals ON organization_id, owner_id, status_id INTO NAME kind VALUE text_id)
    JOIN members USING (kind)
    WHERE id = TRY_CAST(regexp_extract(text_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    GROUP BY deal_id, kind
), offers AS (
    SELECT deal_id_sk_pk, [organization_sk, owner_id_fk, status_id_fk, date_fk] AS held,
           [(SELECT member_key FROM found WHERE deal_id = deal_id_nk AND kind = 'organization_id'),
            (SELECT member_key FROM found WHERE deal_id = deal_id_nk AND kind = 'owner_id'),
            (SELECT member_key FROM found WHERE deal_id = deal_id_nk AND kind = 'status_id'),
            (SELECT min(date_sk_pk) FROM dim_date WHERE full_date = deal_created_date)] AS offered
    FROM fact_deals WHERE deal_id_sk_pk <> -2
), repaired AS (
    SELECT *, [if(coalesce(held[i], -1) = -1, coalesce(offered[i], held[i]), held[i]) FOR i IN [1, 2, 3, 4]] AS mended
    FROM offers
)
SELECT deal_id_sk_pk, mended[1] AS organization_sk, mended[2] AS owner_id_fk, mended[3] AS status_id_fk,
       mended[4] AS date_fk,
       len([i FOR i IN [1, 2, 3, 4] IF mended[i] IS DISTINCT FROM held[i]])::INTEGER AS repaired_keys
FROM repaired
WHERE repaired_keys > 0
