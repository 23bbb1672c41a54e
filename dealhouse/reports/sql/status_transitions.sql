-- Consecutive runs of one status within a deal, counted by the pair of statuses.
WITH states AS (
    SELECT deal_id, ingestion_date, lower(trim(status, ' ')) AS state
    FROM staging_deals WHERE deal_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id, ingestion_date ORDER BY staging_raw_id DESC, state DESC) = 1
), runs AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY deal_id ORDER BY ingestion_date)
), steps AS (
    SELECT deal_id, state AS from_status, lead(state) OVER timeline AS to_status,
           lead(ingestion_date) OVER timeline - ingestion_date AS stay
    FROM runs WINDOW timeline AS (PARTITION BY deal_id ORDER BY ingestion_date)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT deal_id) AS deals, avg(stay) AS mean_stay_days
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
