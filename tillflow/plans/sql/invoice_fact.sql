-- Cost of goods per store, ticket and close time.
SELECT
    store_id, ticket_id, date_close,
    CAST(sum(cost_with_excise) AS DECIMAL(28, 4)) AS cost_with_excise,
    CAST(sum(cost_without_excise) AS DECIMAL(28, 4)) AS cost_without_excise,
    CAST(sum(true_cost_without_excise) AS DECIMAL(28, 4)) AS true_cost_without_excise,
    CAST(sum(base_cost) AS DECIMAL(28, 4)) AS base_cost,
    CAST(sum(CASE WHEN is_sample THEN cost_with_excise ELSE 0 END) AS DECIMAL(28, 4)) AS sample_cost_with_excise,
    CAST(sum(CASE WHEN is_promo THEN cost_with_excise ELSE 0 END) AS DECIMAL(28, 4)) AS promo_cost_with_excise,
    max(process_date) AS process_date
FROM invoice_line
GROUP BY store_id, ticket_id, date_close
