-- Open and overdue receivables per zone and day, from every invoice's balance on every day.
WITH paid AS (
    SELECT a.*, paid_at, paid_at::DATE AS paid_on FROM payment_applications a JOIN payments USING (payment_id)
), days AS (
    SELECT d::DATE AS on_date FROM generate_series(DATE '2024-11-01', DATE '2025-10-31', INTERVAL 1 DAY) t(d)
), balances AS (
    SELECT zone_name, on_date, due_date < on_date AS overdue,
        total - sum(if(paid_on <= on_date, applied_amount, 0)) AS balance
    FROM invoices JOIN properties USING (property_id) LEFT JOIN paid USING (invoice_id)
    JOIN days ON issue_date <= on_date
    WHERE status <> 'ANULADA' GROUP BY invoice_id, zone_name, on_date, due_date, total HAVING balance > 0
)
SELECT zone_name, on_date, count(balance) AS open_invoices, coalesce(sum(balance), 0)::DECIMAL(26, 2) AS open_amount,
    count(*) FILTER (overdue) AS overdue_invoices, sum(if(overdue, balance, 0))::DECIMAL(26, 2) AS overdue_amount
FROM (FROM (SELECT DISTINCT zone_name FROM properties), days) LEFT JOIN balances USING (zone_name, on_date) GROUP BY ALL
