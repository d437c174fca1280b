-- Every invoice with the payments applied to it.
SELECT invoice_id, property_id, status, total, count(payment_id) AS payment_count,
    min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id,
    coalesce(sum(applied_amount), 0)::DECIMAL(26, 2) AS applied, (total - applied)::DECIMAL(26, 2) AS balance
FROM invoices LEFT JOIN payment_applications USING (invoice_id)
GROUP BY invoice_id, property_id, status, total
