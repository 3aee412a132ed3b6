-- Visit type of every live ticket.
SELECT
    t.store_id, t.ticket_id, t.customer_id, t.date_close, f.customer_first_ticket_timestamp,
    CASE
        WHEN t.customer_id IS NULL THEN 'walk_in'
        WHEN t.date_close = f.customer_first_ticket_timestamp THEN 'new'
        ELSE 'returning'
    END AS customer_visit_type,
    t.process_date
FROM bronze_tickets AS t
LEFT JOIN customer_first_tx_timestamp AS f ON f.store_id = t.store_id AND f.customer_id = t.customer_id
