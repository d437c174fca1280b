-- Each pending invoice against the stored payments applied to it.
WITH paid AS (
    SELECT a.*, paid_at, paid_at::DATE AS paid_on FROM payment_applications a JOIN payments USING (payment_id)
), running AS (
    SELECT *, sum(applied_amount) OVER (PARTITION BY invoice_id ORDER BY paid_at) AS so_far FROM paid
), totals AS (
    SELECT invoice_id, property_id, total, coalesce(sum(applied_amount), 0)::DECIMAL(26, 2) AS applied,
        min(paid_at) FILTER (so_far >= total) AS covered_at
    FROM invoices LEFT JOIN running USING (invoice_id) WHERE status = 'PENDIENTE' GROUP BY ALL
)
SELECT * EXCLUDE (covered_at), (total - applied)::DECIMAL(26, 2) AS balance,
    if(applied >= total, 'PAGADO', 'PENDIENTE') AS new_status, if(applied >= total, covered_at, NULL) AS settled_at
FROM totals
