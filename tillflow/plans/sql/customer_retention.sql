WITH visits AS (
  SELECT store_id, customer_id, CAST(date_trunc('week', date_close) AS DATE) AS week
  FROM bronze_tickets WHERE customer_id IS NOT NULL AND date_close IS NOT NULL
), cohorts AS (
  SELECT store_id, customer_id, min(week) AS cohort_week FROM visits GROUP BY ALL
), sizes AS (
  SELECT store_id, cohort_week, count(*) AS cohort_customers FROM cohorts GROUP BY ALL
)
SELECT store_id, cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT customer_id) AS active_customers, count(*) AS tickets
FROM visits JOIN cohorts USING (store_id, customer_id) JOIN sizes USING (store_id, cohort_week)
GROUP BY store_id, cohort_week, weeks_since
