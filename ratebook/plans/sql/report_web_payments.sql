-- Payments made in the portal, with what was applied.
SELECT payment_id, parcel, paid_at, amount, receipt_ref, count(invoice_id) AS invoice_count,
    coalesce(sum(applied_amount), 0)::DECIMAL(26, 2) AS applied, min(invoice_id) AS first_invoice_id
FROM payments LEFT JOIN properties USING (property_id) LEFT JOIN payment_applications USING (payment_id)
WHERE upper(trim(medium, ' ')) = 'WEB' GROUP BY ALL
