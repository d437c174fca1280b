-- Where each property's credit goes, once the staged amounts are allocated and July to October 2025 is billed.
WITH new_payments AS (
    SELECT p.property_id, s.amount
    FROM staged_rows s JOIN properties p USING (parcel)
    WHERE row_kind = 'payment' AND op_date IS NOT NULL AND medium IS NOT NULL AND coalesce(amount > 0, true)
      AND NOT EXISTS (
        FROM payments y
        WHERE y.property_id = p.property_id AND y.paid_at::DATE = s.op_date
          AND y.receipt_ref IS NOT DISTINCT FROM s.receipt_ref)
    QUALIFY row_number() OVER (PARTITION BY parcel, op_date, receipt_ref ORDER BY row_id) = 1
), received AS (
    SELECT property_id, coalesce(sum(amount), 0) AS paid FROM new_payments GROUP BY ALL
), balances AS (
    SELECT property_id, invoice_id, issue_date, total - coalesce(sum(applied_amount), 0) AS owed
    FROM invoices LEFT JOIN payment_applications USING (invoice_id)
    WHERE status = 'PENDIENTE' GROUP BY property_id, invoice_id, issue_date, total HAVING owed > 0
), rests AS (
    SELECT property_id, paid - coalesce(sum(owed), 0) AS rest
    FROM received LEFT JOIN balances USING (property_id) GROUP BY property_id, paid
    UNION ALL
    SELECT property_id, amount - coalesce(sum(applied_amount), 0)
    FROM payments LEFT JOIN payment_applications USING (payment_id) GROUP BY property_id, payment_id, amount
), credits AS (
    SELECT property_id, sum(rest) AS credit FROM rests WHERE rest > 0 AND property_id IS NOT NULL GROUP BY ALL
), deltas AS (
    SELECT property_id, moved_at::DATE AS moved_on, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), due AS (
    SELECT p.*, d::DATE AS issue_date, last_day(d - INTERVAL 1 MONTH) AS previous_month_end,
        previous_month_end - greatest(day(previous_month_end) - day(registered_on), 0)::INTEGER AS previous_day
    FROM properties p, generate_series(DATE '2025-07-01', DATE '2025-10-31', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
), metered AS (
    SELECT *, (
        SELECT coalesce(sum(delta), 0) FROM deltas d
        WHERE d.property_id = due.property_id AND moved_on > previous_day AND moved_on <= issue_date
    ) AS m3
    FROM due ANTI JOIN invoices USING (property_id, issue_date)
), charges AS (
    SELECT DISTINCT property_id, c.code FROM (SELECT property_id, unnest(charges) AS c FROM properties) WHERE c.active
), still_owed AS (
    SELECT property_id, issue_date, invoice_id,
        least(owed, sum(owed) OVER (PARTITION BY property_id ORDER BY issue_date, invoice_id) - coalesce(paid, 0))
        AS owed
    FROM balances LEFT JOIN received USING (property_id)
    UNION ALL
    SELECT property_id, issue_date, NULL, sum(CASE code
        WHEN 'AGUA' THEN 5000 + 1000 * greatest(m3 - 30, 0)
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, issue_date) % 6 = 0 THEN 150000 END
    END)
    FROM metered JOIN charges USING (property_id) GROUP BY property_id, issue_date
), queue AS (
    SELECT *, sum(owed) OVER (PARTITION BY property_id ORDER BY issue_date, invoice_id) - owed AS owed_before
    FROM still_owed WHERE owed > 0
), shares AS (
    SELECT property_id, credit, owed_before, issue_date, least(owed, credit - owed_before) AS share,
        owed - share AS balance
    FROM credits JOIN queue USING (property_id)
    UNION ALL
    SELECT property_id, credit, NULL, NULL, credit - coalesce(sum(owed), 0), NULL
    FROM credits LEFT JOIN queue USING (property_id) GROUP BY property_id, credit
)
SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY owed_before NULLS LAST)::INTEGER AS share_no,
    credit::DECIMAL(26, 2) AS credit, issue_date, share::DECIMAL(26, 2) AS applied_amount,
    balance::DECIMAL(26, 2) AS balance
FROM shares WHERE share > 0
