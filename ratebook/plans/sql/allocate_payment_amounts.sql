-- The shares of each new payment: where its stretch of the money paid overlaps a stretch of the money owed.
WITH new_payments AS (
    SELECT s.row_id, p.property_id, s.op_date, s.amount, s.receipt_ref
    FROM staged_rows s JOIN properties p USING (parcel)
    WHERE row_kind = 'payment' AND op_date IS NOT NULL AND medium IS NOT NULL AND coalesce(amount > 0, true)
      AND NOT EXISTS (
        FROM payments y
        WHERE y.property_id = p.property_id AND y.paid_at::DATE = s.op_date
          AND y.receipt_ref IS NOT DISTINCT FROM s.receipt_ref)
    QUALIFY row_number() OVER (PARTITION BY parcel, op_date, receipt_ref ORDER BY row_id) = 1
), paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY property_id ORDER BY op_date, row_id) AS upto
    FROM new_payments WHERE amount IS NOT NULL
), balances AS (
    SELECT property_id, invoice_id, issue_date, total - coalesce(sum(applied_amount), 0) AS amount
    FROM invoices LEFT JOIN payment_applications USING (invoice_id)
    WHERE status = 'PENDIENTE' GROUP BY property_id, invoice_id, issue_date, total
), owed AS (
    SELECT *, sum(amount) OVER (PARTITION BY property_id ORDER BY issue_date, invoice_id) AS upto
    FROM balances WHERE amount > 0
), shares AS (
    SELECT row_id, property_id, invoice_id, o.upto AS position,
        least(p.upto, o.upto) - greatest(p.upto - p.amount, o.upto - o.amount) AS share, o.upto <= p.upto AS closes
    FROM paid p JOIN owed o USING (property_id)
    UNION ALL
    SELECT row_id, property_id, NULL, NULL,
        least(amount, upto - (SELECT coalesce(max(upto), 0) FROM owed WHERE property_id = p.property_id)), false
    FROM paid p
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY position NULLS LAST)::INTEGER AS share_no,
    property_id, invoice_id, share::DECIMAL(16, 2) AS applied_amount, closes AS closes_invoice
FROM shares WHERE share > 0
