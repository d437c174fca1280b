-- The columns, row count and control total that each exported report must have.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
)
SELECT 'morosidad' AS report_name,
    'parcel,zone_name,land_use,invoice_count,pending_count,pending_amount,overdue_count,overdue_amount,'
        || 'oldest_due_date,days_late' AS column_names,
    count(DISTINCT property_id) AS row_count, coalesce(sum(total), 0)::DECIMAL(22, 3) AS control_total
FROM invoices SEMI JOIN properties USING (property_id) WHERE status = 'PENDIENTE'
UNION ALL
SELECT 'pagosxml', 'payment_id,parcel,paid_at,amount,medium,receipt_ref,invoice_count,applied,unapplied',
    count(*), coalesce(sum(amount), 0)::DECIMAL(22, 3)
FROM payments WHERE upper(trim(medium, ' ')) IS DISTINCT FROM 'WEB'
UNION ALL
SELECT 'pagosweb', 'payment_id,parcel,paid_at,amount,receipt_ref,invoice_count,applied,first_invoice_id',
    count(*), coalesce(sum(amount), 0)::DECIMAL(22, 3)
FROM payments WHERE upper(trim(medium, ' ')) = 'WEB'
UNION ALL
SELECT 'consumo', 'parcel,month,readings,metered_m3,credit_m3,debit_m3,consumption_m3',
    count(DISTINCT (property_id, date_trunc('month', moved_at))), coalesce(sum(delta), 0)::DECIMAL(22, 3)
FROM deltas SEMI JOIN properties USING (property_id) WHERE type_code IN (1, 2, 3)
