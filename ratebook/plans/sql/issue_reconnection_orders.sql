-- Reconnections for properties with an open cut and no overdue invoice.
WITH open_cuts AS (
    SELECT property_id, min(o.ordered_at) AS cut_at, count(*) AS cuts
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
    WHERE o.kind = 'CORTE' AND o.status = 'ABIERTA' GROUP BY ALL
)
SELECT property_id, parcel, 'RECONEXION' AS kind, 'ABIERTA' AS status, DATE '2025-11-01' AS ordered_on,
    30000::DECIMAL(16, 2) AS fee, cut_at, (ordered_on - cut_at::DATE)::INTEGER AS days_cut
FROM open_cuts JOIN properties USING (property_id)
WHERE property_id NOT IN (SELECT property_id FROM invoices WHERE status = 'PENDIENTE' AND due_date < '2025-11-01')
