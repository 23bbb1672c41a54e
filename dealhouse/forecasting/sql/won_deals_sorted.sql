-- All deals with a win date, in date order.
SELECT won_time, deal_value FROM fact_deals WHERE won_time IS NOT NULL ORDER BY won_time
