-- What each channel pays of each pending invoice, when it gets only those that the channels before left open.
WITH pending AS (
    SELECT invoice_id, property_id, issue_date, total, coalesce(sum(applied_amount), 0) AS applied,
        coalesce(sum(applied_amount) FILTER (payment_id IN (SELECT payment_id FROM payments)), 0) AS stored
    FROM invoices LEFT JOIN payment_applications USING (invoice_id)
    WHERE status = 'PENDIENTE' GROUP BY invoice_id, property_id, issue_date, total
), requested AS (
    SELECT DISTINCT invoice_id, 'portal' AS channel
    FROM payment_requests JOIN portal_users USING (user_id)
    JOIN invoices USING (invoice_id) JOIN properties USING (property_id)
    WHERE user_id <> 0 AND invoice_id <> 0 AND list_contains(parcels, parcel)
      AND coalesce(length(medium), 0) <= 32 AND coalesce(length(receipt_ref), 0) <= 64
), after_portal AS (
    SELECT *, if(stored >= total, 'stored', channel) AS closer,
        if(closer IS NULL, greatest(total - applied, 0), 0) AS owed
    FROM pending LEFT JOIN requested USING (invoice_id)
), new_payments AS (
    SELECT s.row_id, p.property_id, s.op_date, s.amount
    FROM staged_rows s JOIN properties p USING (parcel)
    WHERE row_kind = 'payment' AND op_date IS NOT NULL AND medium IS NOT NULL AND coalesce(amount > 0, true)
      AND NOT EXISTS (
        FROM payments y
        WHERE y.property_id = p.property_id AND y.paid_at::DATE = s.op_date
          AND y.receipt_ref IS NOT DISTINCT FROM s.receipt_ref)
    QUALIFY row_number() OVER (PARTITION BY parcel, op_date, receipt_ref ORDER BY row_id) = 1
), allocations AS (
    SELECT *, least(owed, greatest(
        coalesce(paid, 0) + owed - sum(owed) OVER (PARTITION BY property_id ORDER BY issue_date, invoice_id), 0))
        AS allocated
    FROM after_portal
    LEFT JOIN (SELECT property_id, sum(amount) AS paid FROM new_payments GROUP BY ALL) USING (property_id)
), after_amounts AS (
    SELECT * REPLACE (if(owed > 0 AND allocated = owed, 'amount', closer) AS closer) FROM allocations
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY issue_date, invoice_id) AS place, (
        SELECT count(*) FROM new_payments y
        WHERE y.property_id = i.property_id AND y.amount IS NULL AND y.op_date >= i.issue_date) AS payments_since
    FROM after_amounts i WHERE closer IS NULL
), fed AS (
    -- An invoice's turn comes if, since each invoice up to it, enough payments came for all from there on.
    SELECT invoice_id FROM queue
    QUALIFY min(place + payments_since) OVER (PARTITION BY property_id ORDER BY place) > place
), closed AS (
    SELECT *, if(invoice_id IN (FROM fed), 'feed', closer) AS closed_by FROM after_amounts
)
SELECT invoice_id, property_id, total, stored::DECIMAL(26, 2) AS stored_amount,
    if(closed_by = 'portal', total, 0)::DECIMAL(26, 2) AS portal_amount,
    allocated::DECIMAL(26, 2) AS allocated_amount, if(closed_by = 'feed', total, 0)::DECIMAL(26, 2) AS feed_amount,
    (total - stored - portal_amount - allocated - feed_amount)::DECIMAL(26, 2) AS balance,
    closed_by, if(closed_by IS NULL, 'PENDIENTE', 'PAGADO') AS new_status
FROM closed
