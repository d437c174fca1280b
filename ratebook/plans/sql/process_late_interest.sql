-- Interest of 4% per 30 days on each overdue invoice, worked in whole cents to stay exact.
SELECT invoice_id, property_id, due_date, total, (DATE '2025-11-01' - due_date)::INTEGER AS days_late,
    (sign(total) * (((abs(total) * 100)::HUGEINT * 4 * days_late + 1500) // 3000) * 0.01)::DECIMAL(26, 2) AS interest,
    (total + interest)::DECIMAL(26, 2) AS amount_due
FROM invoices WHERE status = 'PENDIENTE' AND due_date < '2025-11-01'
