-- The five smallest report rows (by grain, NULLs first) that break a row rule,
-- with the rules they break in rule order.
WITH flagged AS (
    SELECT
        store_id, hour_close, ticket_type, revenue_source, ticket_source, customer_type,
        customer_visit_type, is_sample, is_promo,
        list_filter([
            CASE WHEN synth_key IS NULL THEN 'required:synth_key' END,
            CASE WHEN org_id IS NULL THEN 'required:org_id' END,
            CASE WHEN store_id IS NULL THEN 'required:store_id' END,
            CASE WHEN analytics_id IS NULL THEN 'required:analytics_id' END,
            CASE WHEN hour_close IS NULL THEN 'required:hour_close' END,
            CASE WHEN ticket_type IS NULL THEN 'required:ticket_type' END,
            CASE WHEN revenue_source IS NULL THEN 'required:revenue_source' END,
            CASE WHEN customer_type IS NULL THEN 'required:customer_type' END,
            CASE WHEN customer_visit_type IS NULL THEN 'required:customer_visit_type' END,
            CASE WHEN is_sample IS NULL THEN 'required:is_sample' END,
            CASE WHEN is_promo IS NULL THEN 'required:is_promo' END,
            CASE WHEN customer_count IS NULL THEN 'required:customer_count' END,
            CASE WHEN ticket_count IS NULL THEN 'required:ticket_count' END,
            CASE WHEN gross_sales IS NULL THEN 'required:gross_sales' END,
            CASE WHEN net_sales IS NULL THEN 'required:net_sales' END,
            CASE WHEN customer_visit_type NOT IN ('new', 'returning', 'walk_in')
                 THEN 'enum:customer_visit_type' END,
            CASE WHEN customer_count < 0 THEN 'nonnegative:customer_count' END,
            CASE WHEN ticket_count < 0 THEN 'nonnegative:ticket_count' END
        ], lambda r: r IS NOT NULL) AS failed_rules
    FROM ra_hourly_sales
)
SELECT *
FROM flagged
WHERE len(failed_rules) > 0
ORDER BY store_id NULLS FIRST, hour_close NULLS FIRST, ticket_type NULLS FIRST, revenue_source NULLS FIRST,
         ticket_source NULLS FIRST, customer_type NULLS FIRST, customer_visit_type NULLS FIRST,
         is_sample NULLS FIRST, is_promo NULLS FIRST
LIMIT 5
