-- Each application between a stored payment and a stored invoice, in the order the invoice was paid.
WITH paid AS (
    SELECT a.*, paid_at, paid_at::DATE AS paid_on FROM payment_applications a JOIN payments USING (payment_id)
)
SELECT invoice_id, payment_id, paid_at, applied_amount, (row_number() OVER in_order)::INTEGER AS payment_no,
    (total - sum(applied_amount) OVER in_order)::DECIMAL(26, 2) AS remaining,
    count(*) OVER (PARTITION BY payment_id) AS invoices_covered, (paid_on - due_date)::INTEGER AS days_after_due
FROM paid JOIN invoices USING (invoice_id)
WINDOW in_order AS (PARTITION BY invoice_id ORDER BY paid_at, payment_id)
