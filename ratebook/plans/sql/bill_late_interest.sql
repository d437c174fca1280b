-- The invoices of November and December 2025, with the interest that overdue ones have accrued. 0.04 / 30 is 1 / 750.
WITH deltas AS (
    SELECT property_id, moved_at::DATE AS moved_on, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), charges AS (
    SELECT DISTINCT property_id, c.code FROM (SELECT property_id, unnest(charges) AS c FROM properties) WHERE c.active
), due AS (
    SELECT property_id, registered_on, area_m2, fiscal_value, d::DATE AS issue_date,
        last_day(d - INTERVAL 1 MONTH) AS previous_month_end,
        previous_month_end - greatest(day(previous_month_end) - day(registered_on), 0)::INTEGER AS previous_day
    FROM properties p, generate_series(DATE '2025-11-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
      AND NOT EXISTS (FROM invoices i WHERE i.property_id = p.property_id AND i.issue_date = d)
), metered AS (
    SELECT due.*, coalesce(sum(delta) FILTER (moved_on > previous_day AND moved_on <= issue_date), 0) AS m3
    FROM due LEFT JOIN deltas USING (property_id) GROUP BY ALL
), charged AS (
    SELECT property_id, issue_date, sum(CASE code
        WHEN 'AGUA' THEN 5000 + 1000 * greatest(m3 - 30, 0)
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, issue_date) % 6 = 0 THEN 150000 END
    END) AS amount
    FROM metered LEFT JOIN charges USING (property_id) GROUP BY property_id, issue_date
), debts AS (
    SELECT property_id, issue_date AS owed_since, due_date, total AS base FROM invoices i
    WHERE status = 'PENDIENTE' AND total > (
        SELECT coalesce(sum(applied_amount), 0) FROM payment_applications SEMI JOIN payments USING (payment_id)
        WHERE invoice_id = i.invoice_id)
    UNION ALL
    SELECT property_id, issue_date, issue_date + 15, amount FROM charged WHERE amount IS NOT NULL
), accrued AS (
    SELECT property_id, issue_date, owed_since,
        greatest(((base * 100)::HUGEINT * (issue_date - due_date) + 375) // 750, 0)::BIGINT * 0.01 AS so_far
    FROM charged JOIN debts USING (property_id) WHERE owed_since < issue_date AND due_date < issue_date
), lines AS (
    SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY property_id, owed_since ORDER BY issue_date) AS line
    FROM accrued QUALIFY line > 0
)
SELECT property_id, issue_date, issue_date + 15 AS due_date, count(line) AS interest_lines,
    coalesce(sum(line), 0)::DECIMAL(26, 2) AS interest, (coalesce(amount, 0) + interest)::DECIMAL(16, 2) AS total
FROM charged LEFT JOIN lines USING (property_id, issue_date)
GROUP BY property_id, issue_date, amount HAVING amount IS NOT NULL OR interest_lines > 0
