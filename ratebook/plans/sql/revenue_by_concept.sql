-- Billed, paid and pending amounts per month, zone and charge code.
WITH lines AS (
    SELECT * EXCLUDE (l), l.code, coalesce(l.quantity, 1)::DECIMAL(20, 3) * coalesce(l.unit_price, 0) AS subtotal
    FROM (SELECT invoice_id, property_id, issue_date, status, unnest(line_items) AS l FROM invoices)
    WHERE l IS NOT NULL
)
SELECT strftime(issue_date, '%Y-%m') AS month, zone_name, coalesce(code, '(none)') AS code,
    count(DISTINCT invoice_id) AS invoice_count, round(sum(subtotal), 2)::DECIMAL(26, 2) AS billed,
    round(sum(if(status = 'PAGADO', subtotal, 0)), 2)::DECIMAL(26, 2) AS paid,
    round(sum(if(status = 'PENDIENTE', subtotal, 0)), 2)::DECIMAL(26, 2) AS pending
FROM lines JOIN properties USING (property_id) WHERE status IN ('PENDIENTE', 'PAGADO') GROUP BY ALL
