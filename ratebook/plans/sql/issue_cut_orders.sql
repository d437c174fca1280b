-- Cuts for properties with water, no open cut and an invoice more than ten days overdue.
WITH charges AS (
    SELECT property_id, c.code, c.active FROM (SELECT property_id, unnest(charges) AS c FROM properties)
), open_cuts AS (
    SELECT property_id, min(o.ordered_at) AS cut_at, count(*) AS cuts
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
    WHERE o.kind = 'CORTE' AND o.status = 'ABIERTA' GROUP BY ALL
)
SELECT property_id, parcel, 'CORTE' AS kind, 'ABIERTA' AS status, DATE '2025-11-01' AS ordered_on,
    count(*) AS invoices_past_grace, sum(total)::DECIMAL(26, 2) AS amount_past_grace,
    first(invoice_id ORDER BY due_date, invoice_id) AS oldest_invoice_id
FROM invoices i JOIN properties USING (property_id) ANTI JOIN open_cuts USING (property_id)
WHERE i.status = 'PENDIENTE' AND due_date + 10 < '2025-11-01'
  AND property_id IN (SELECT property_id FROM charges WHERE code = 'AGUA' AND active)
GROUP BY property_id, parcel
