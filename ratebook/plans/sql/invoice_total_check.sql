-- Invoices whose total is not the sum of their lines.
WITH lines AS (
    SELECT * EXCLUDE (l), l.code, coalesce(l.quantity, 1)::DECIMAL(20, 3) * coalesce(l.unit_price, 0) AS subtotal
    FROM (SELECT invoice_id, property_id, issue_date, status, unnest(line_items) AS l FROM invoices)
    WHERE l IS NOT NULL
)
SELECT invoice_id, total, round(coalesce(sum(subtotal), 0), 2)::DECIMAL(26, 2) AS lines_total,
    count(subtotal)::INTEGER AS line_count, (total - lines_total)::DECIMAL(26, 2) AS difference
FROM invoices LEFT JOIN lines USING (invoice_id) GROUP BY invoice_id, total HAVING total <> lines_total
