-- Payments that did not come from the portal, with what was applied.
SELECT payment_id, parcel, paid_at, amount, medium, receipt_ref, count(invoice_id) AS invoice_count,
    coalesce(sum(applied_amount), 0)::DECIMAL(26, 2) AS applied, (amount - applied)::DECIMAL(26, 2) AS unapplied
FROM payments LEFT JOIN properties USING (property_id) LEFT JOIN payment_applications USING (payment_id)
WHERE upper(trim(medium, ' ')) IS DISTINCT FROM 'WEB'
GROUP BY payment_id, parcel, paid_at, amount, medium, receipt_ref
