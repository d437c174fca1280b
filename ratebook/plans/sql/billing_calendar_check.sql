-- Billing days without an invoice, and invoices on other days.
WITH due AS (
    SELECT p.*, d::DATE AS issue_date
    FROM properties p, generate_series(DATE '2024-11-01', DATE '2025-10-31', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
)
SELECT property_id, issue_date AS on_date, 'missing' AS finding, NULL::BIGINT AS invoice_id
FROM due ANTI JOIN invoices USING (property_id, issue_date)
UNION ALL
SELECT property_id, issue_date, 'off_cycle', invoice_id
FROM invoices SEMI JOIN properties USING (property_id) ANTI JOIN due USING (property_id, issue_date)
WHERE issue_date BETWEEN '2024-11-01' AND '2025-10-31'
