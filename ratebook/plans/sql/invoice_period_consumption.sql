-- The property's accumulated volume at each invoice, and the part since the invoice before.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), accumulated AS (
    SELECT invoice_id, i.property_id, issue_date, coalesce(sum(delta), 0)::DECIMAL(22, 3) AS accumulated_m3
    FROM invoices i LEFT JOIN deltas d ON d.property_id = i.property_id AND moved_at::DATE <= issue_date GROUP BY ALL
)
SELECT invoice_id, property_id, issue_date, lag(issue_date) OVER in_order AS previous_issue_date, accumulated_m3,
    (accumulated_m3 - lag(accumulated_m3) OVER in_order)::DECIMAL(22, 3) AS period_m3
FROM accumulated WINDOW in_order AS (PARTITION BY property_id ORDER BY issue_date, invoice_id)
