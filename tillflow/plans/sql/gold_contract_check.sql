-- Violations of the report's row contract, one row per rule (the stored
-- report always has the declared columns, so the schema rule counts 0).
SELECT rule, violations
FROM (
    SELECT
        count(*) FILTER (WHERE synth_key IS NULL) AS "required:synth_key",
        count(*) FILTER (WHERE org_id IS NULL) AS "required:org_id",
        count(*) FILTER (WHERE store_id IS NULL) AS "required:store_id",
        count(*) FILTER (WHERE analytics_id IS NULL) AS "required:analytics_id",
        count(*) FILTER (WHERE hour_close IS NULL) AS "required:hour_close",
        count(*) FILTER (WHERE ticket_type IS NULL) AS "required:ticket_type",
        count(*) FILTER (WHERE revenue_source IS NULL) AS "required:revenue_source",
        count(*) FILTER (WHERE customer_type IS NULL) AS "required:customer_type",
        count(*) FILTER (WHERE customer_visit_type IS NULL) AS "required:customer_visit_type",
        count(*) FILTER (WHERE is_sample IS NULL) AS "required:is_sample",
        count(*) FILTER (WHERE is_promo IS NULL) AS "required:is_promo",
        count(*) FILTER (WHERE customer_count IS NULL) AS "required:customer_count",
        count(*) FILTER (WHERE ticket_count IS NULL) AS "required:ticket_count",
        count(*) FILTER (WHERE gross_sales IS NULL) AS "required:gross_sales",
        count(*) FILTER (WHERE net_sales IS NULL) AS "required:net_sales",
        count(*) FILTER (WHERE customer_visit_type NOT IN ('new', 'returning', 'walk_in'))
            AS "enum:customer_visit_type",
        count(*) FILTER (WHERE customer_count < 0) AS "nonnegative:customer_count",
        count(*) FILTER (WHERE ticket_count < 0) AS "nonnegative:ticket_count",
        0 AS "schema"
    FROM ra_hourly_sales
) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
