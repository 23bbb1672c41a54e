-- Lost deals per industry and cleaned reason.
WITH lost AS (
    SELECT coalesce(industry, 'Unknown') AS industry, deal_value,
           lower(trim(regexp_replace(lost_reason, '[\s\v\x85\pZ]+', ' ', 'g'), ' ')) AS cleaned
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE lost_reason IS NOT NULL AND won_time IS NULL
)
SELECT industry, if(cleaned = '', 'unknown', cleaned) AS reason, count(*) AS deals,
       coalesce(sum(deal_value) FILTER (deal_value > 0), 0)::DECIMAL(28, 2) AS lost_value,
       count(*) / sum(count(*)) OVER (PARTITION BY industry) AS share
FROM lost
GROUP BY industry, reason
