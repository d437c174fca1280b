-- Every staged payment with its outcome, and the id it gets if it is inserted.
WITH taken AS (
    SELECT coalesce(max(payment_id), 0) AS highest FROM (
        SELECT payment_id FROM payments
        UNION ALL SELECT payment_id FROM payment_applications)
), staged AS (
    SELECT row_id, parcel, property_id, op_date, amount, medium, receipt_ref,
        op_date IS NULL OR medium IS NULL OR coalesce(amount <= 0, false) AS invalid
    FROM staged_rows LEFT JOIN properties USING (parcel) WHERE row_kind = 'payment'
), reviewed AS (
    SELECT * EXCLUDE (parcel, invalid), CASE
        WHEN invalid THEN 'invalid'
        WHEN property_id IS NULL THEN 'unknown_parcel'
        WHEN EXISTS (
            FROM payments y WHERE y.property_id = s.property_id AND y.paid_at::DATE = s.op_date
              AND y.receipt_ref IS NOT DISTINCT FROM s.receipt_ref) THEN 'stored'
        WHEN row_id > min(row_id) OVER (PARTITION BY invalid, parcel, op_date, receipt_ref) THEN 'repeat'
        ELSE 'inserted'
    END AS outcome
    FROM staged s
)
SELECT *, CASE WHEN outcome = 'inserted' THEN (SELECT highest FROM taken)
    + row_number() OVER (PARTITION BY outcome ORDER BY op_date, row_id) END AS payment_id
FROM reviewed
