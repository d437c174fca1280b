-- Each property's invoices and payments with a running balance.
WITH entries(entry_kind, entry_id, property_id, entry_date, amount) AS (
    SELECT 'invoice', invoice_id, property_id, issue_date, total FROM invoices WHERE status <> 'ANULADA'
    UNION ALL
    SELECT 'payment', payment_id, property_id, paid_at::DATE, -amount FROM payments WHERE property_id IS NOT NULL
)
SELECT entry_kind, entry_id, property_id, row_number() OVER in_order AS entry_no, entry_date, amount,
    (sum(amount) OVER in_order)::DECIMAL(26, 2) AS balance
FROM entries WINDOW in_order AS (PARTITION BY property_id ORDER BY entry_date, entry_kind = 'payment', entry_id)
