-- Every parcel with what it was billed, voided invoices aside, and what is pending.
SELECT property_id, parcel, count(invoice_id) AS invoice_count,
    coalesce(sum(total) FILTER (status <> 'ANULADA'), 0)::DECIMAL(26, 2) AS billed,
    coalesce(sum(total) FILTER (status = 'PENDIENTE'), 0)::DECIMAL(26, 2) AS pending,
    max(issue_date) AS last_issue_date
FROM properties LEFT JOIN invoices USING (property_id)
GROUP BY property_id, parcel
