-- Disagreements between payments, their applications and invoice statuses.
WITH of_payments AS (
    SELECT payment_id, amount - coalesce(sum(applied_amount), 0) AS gap
    FROM payments LEFT JOIN payment_applications USING (payment_id) GROUP BY payment_id, amount
), of_invoices AS (
    SELECT invoice_id, status, total - coalesce(sum(applied_amount), 0) AS gap
    FROM invoices LEFT JOIN payment_applications USING (invoice_id) GROUP BY invoice_id, status, total
), findings(finding, subject_id, gap) AS (
    SELECT if(gap > 0, 'payment_unapplied', 'payment_overapplied'), payment_id, gap FROM of_payments WHERE gap <> 0
    UNION ALL SELECT 'payment_repeated', payment_id, amount FROM payments p WHERE EXISTS (
        FROM payments e
        WHERE e.payment_id < p.payment_id AND e.amount = p.amount AND e.paid_at::DATE = p.paid_at::DATE
          AND e.property_id = p.property_id AND e.receipt_ref = p.receipt_ref)
    UNION ALL SELECT 'invoice_overpaid', invoice_id, gap FROM of_invoices WHERE gap < 0
    UNION ALL SELECT 'paid_not_covered', invoice_id, gap FROM of_invoices WHERE status = 'PAGADO' AND gap > 0
    UNION ALL SELECT 'covered_still_pending', invoice_id, gap FROM of_invoices WHERE status = 'PENDIENTE' AND gap <= 0
)
SELECT finding, subject_id, gap::DECIMAL(26, 2) AS difference FROM findings
