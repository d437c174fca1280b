-- The rows of each fact table per month.
SELECT table_name, strftime(moment, '%Y-%m') AS month, count(*) AS row_count
FROM (
    SELECT 'meter_movements' AS table_name, moved_at AS moment FROM meter_movements
    UNION ALL SELECT 'payments', paid_at FROM payments
    UNION ALL SELECT 'invoices', issue_date FROM invoices)
GROUP BY ALL
