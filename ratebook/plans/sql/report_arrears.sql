-- What each parcel with a pending invoice owes and since when.
WITH marked AS (
    SELECT *, status = 'PENDIENTE' AS pending, pending AND due_date < '2025-11-01' AS overdue FROM invoices
)
SELECT parcel, zone_name, land_use, count(*) AS invoice_count,
    count(*) FILTER (pending) AS pending_count, sum(total) FILTER (pending)::DECIMAL(26, 2) AS pending_amount,
    count(*) FILTER (overdue) AS overdue_count, sum(if(overdue, total, 0))::DECIMAL(26, 2) AS overdue_amount,
    min(due_date) FILTER (pending) AS oldest_due_date,
    greatest(DATE '2025-11-01' - oldest_due_date, 0)::INTEGER AS days_late
FROM marked JOIN properties USING (property_id) GROUP BY parcel, zone_name, land_use HAVING pending_count > 0
