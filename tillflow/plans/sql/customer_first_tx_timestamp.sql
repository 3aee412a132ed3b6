-- First close time per store and known customer.
SELECT store_id, customer_id, min(date_close) AS customer_first_ticket_timestamp
FROM bronze_tickets
WHERE customer_id IS NOT NULL AND date_close IS NOT NULL
GROUP BY store_id, customer_id
