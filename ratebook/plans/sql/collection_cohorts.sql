-- How much of each month's billing was collected, and by when.
WITH paid AS (
    SELECT a.*, paid_at, paid_at::DATE AS paid_on FROM payment_applications a JOIN payments USING (payment_id)
), per_invoice AS (
    SELECT strftime(issue_date, '%Y-%m') AS month, total,
        least(total, sum(if(paid_on <= due_date, applied_amount, 0))) AS by_due,
        least(total, sum(if(paid_on <= due_date + 30, applied_amount, 0))) AS by_30,
        least(total, sum(if(paid_on <= due_date + 90, applied_amount, 0))) AS by_90,
        least(total, coalesce(sum(applied_amount), 0)) AS ever
    FROM invoices LEFT JOIN paid USING (invoice_id)
    WHERE total > 0 AND status <> 'ANULADA' GROUP BY invoice_id, issue_date, total
)
SELECT month, count(*) AS invoice_count, sum(total)::DECIMAL(26, 2) AS billed,
    sum(by_due)::DECIMAL(26, 2) AS collected_by_due, sum(by_30)::DECIMAL(26, 2) AS collected_30,
    sum(by_90)::DECIMAL(26, 2) AS collected_90, sum(ever)::DECIMAL(26, 2) AS collected,
    collected::DOUBLE / billed::DOUBLE AS collection_rate
FROM per_invoice GROUP BY month
