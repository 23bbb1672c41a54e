-- For the deals created in each month, those won at each age in months and the share won so far.
WITH deals AS (
    SELECT date_trunc('month', deal_created_date)::DATE AS cohort,
           CASE WHEN won_time >= deal_created_date THEN date_diff('month', deal_created_date, won_time) END
               AS age_months
    FROM fact_deals WHERE deal_created_date IS NOT NULL
), ages AS (
    SELECT cohort, count(*) AS cohort_deals, unnest(generate_series(0, coalesce(max(age_months), 0))) AS age_months
    FROM deals GROUP BY cohort
)
SELECT cohort, ages.age_months::INTEGER AS age_months, cohort_deals, count(deals.cohort) AS won_deals,
       sum(count(deals.cohort)) OVER (PARTITION BY cohort ORDER BY ages.age_months) / cohort_deals AS won_share
FROM ages LEFT JOIN deals USING (cohort, age_months)
GROUP BY cohort, ages.age_months, cohort_deals
