-- Unseen statuses with a valid id and a name, as the last such row of their earliest date has them.
WITH named AS (
    SELECT TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS status_id_nk, *
    FROM staging_deals
    WHERE status IS NOT NULL
), unseen AS (
    SELECT status_id_nk, status, ingestion_date AS added_on
    FROM named ANTI JOIN dim_deal_status USING (status_id_nk)
    WHERE status_id_nk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY status_id_nk ORDER BY ingestion_date, staging_raw_id DESC, status DESC) = 1
)
SELECT (SELECT greatest(max(status_id_sk_pk), 0) FROM dim_deal_status)
           + row_number() OVER (ORDER BY added_on, status_id_nk) AS status_id_sk_pk, *
FROM unseen
