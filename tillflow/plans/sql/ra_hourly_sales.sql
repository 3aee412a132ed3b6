-- The hourly sales report.
WITH enriched AS (
    SELECT
        s.org_id, t.store_id, s.analytics_id, s.org_name, s.store_name, s.store_url, s.external_store_id,
        date_trunc('hour', t.date_close) AS hour_close,
        t.ticket_type, t.ticket_source, t.revenue_source, t.customer_type,
        coalesce(v.customer_visit_type, 'walk_in') AS customer_visit_type,
        t.is_sample, t.is_promo, t.customer_id, t.ticket_id,
        t.units_sold, t.gross_sales, t.net_sales, t.discounts, t.returns,
        coalesce(t.discounts, 0) - coalesce(t.returns, 0) AS tier_discounts,
        t.net_sales + coalesce(x.taxes, 0) AS gross_receipts,
        coalesce(x.taxes, 0) AS taxes,
        coalesce(c.cost_with_excise, 0) AS cost_with_excise,
        coalesce(c.cost_without_excise, 0) AS cost_without_excise,
        coalesce(c.true_cost_without_excise, 0) AS true_cost_without_excise,
        coalesce(c.base_cost, 0) AS base_cost,
        coalesce(c.sample_cost_with_excise, 0) AS sample_cost_with_excise,
        coalesce(c.promo_cost_with_excise, 0) AS promo_cost_with_excise,
        t.process_date
    FROM ticket_sales AS t
    JOIN tenant_stores AS s ON s.store_id = t.store_id
    LEFT JOIN customer_first_tx AS v ON v.store_id = t.store_id AND v.ticket_id = t.ticket_id
    LEFT JOIN ticketline_tax_totals AS x ON x.store_id = t.store_id AND x.ticket_id = t.ticket_id
    LEFT JOIN invoice_fact AS c ON c.store_id = t.store_id AND c.ticket_id = t.ticket_id
),
grouped AS (
    SELECT
        org_id, store_id, analytics_id, org_name, store_name, store_url, external_store_id, hour_close,
        ticket_type, ticket_source, revenue_source, customer_type, customer_visit_type, is_sample, is_promo,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT ticket_id) AS ticket_count,
        CAST(sum(units_sold) AS DECIMAL(38, 4)) AS units_sold,
        CAST(sum(gross_sales) AS DECIMAL(38, 8)) AS gross_sales,
        CAST(sum(net_sales) AS DECIMAL(38, 8)) AS net_sales,
        CAST(sum(discounts) AS DECIMAL(38, 4)) AS discounts,
        CAST(sum(returns) AS DECIMAL(38, 4)) AS returns,
        CAST(sum(tier_discounts) AS DECIMAL(38, 4)) AS tier_discounts,
        CAST(sum(gross_receipts) AS DECIMAL(38, 8)) AS gross_receipts,
        CAST(sum(taxes) AS DECIMAL(38, 4)) AS taxes,
        CAST(sum(cost_with_excise) AS DECIMAL(38, 4)) AS cost_with_excise,
        CAST(sum(cost_without_excise) AS DECIMAL(38, 4)) AS cost_without_excise,
        CAST(sum(true_cost_without_excise) AS DECIMAL(38, 4)) AS true_cost_without_excise,
        CAST(sum(base_cost) AS DECIMAL(38, 4)) AS base_cost,
        CAST(sum(sample_cost_with_excise) AS DECIMAL(38, 4)) AS sample_cost_with_excise,
        CAST(sum(promo_cost_with_excise) AS DECIMAL(38, 4)) AS promo_cost_with_excise,
        max(process_date) AS last_sync
    FROM enriched
    GROUP BY ALL
)
SELECT
    md5(org_id || '|' || store_id || '|' || revenue_source || '|'
        || strftime(hour_close, '%Y-%m-%d %H:%M:%S.%g') || '|' || ticket_type || '|'
        || CAST(is_sample AS VARCHAR) || '|' || customer_visit_type || '|' || customer_type || '|'
        || CAST(is_promo AS VARCHAR)) AS synth_key,
    *
FROM grouped
