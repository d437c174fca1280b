-- The invoices of November 2025, at the standing tariffs.
WITH taken AS (
    SELECT coalesce(max(invoice_id), 0) AS highest FROM (
        SELECT invoice_id FROM invoices
        UNION ALL SELECT invoice_id FROM payment_applications)
), deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), charges AS (
    SELECT property_id, c.code, c.active FROM (SELECT property_id, unnest(charges) AS c FROM properties)
), due AS (
    SELECT p.*, d::DATE AS issue_date
    FROM properties p, generate_series(DATE '2025-11-01', DATE '2025-11-30', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
), periods AS (
    SELECT *, last_day(issue_date - INTERVAL 1 MONTH) AS previous_month_end,
        previous_month_end - greatest(day(previous_month_end) - day(registered_on), 0)::INTEGER AS previous_day
    FROM due ANTI JOIN invoices USING (property_id, issue_date)
), metered AS (
    SELECT *, (
        SELECT coalesce(sum(delta), 0) FROM deltas d
        WHERE d.property_id = p.property_id AND moved_at::DATE > previous_day AND moved_at::DATE <= issue_date
    ) AS m3
    FROM periods p
), lines AS (
    SELECT property_id, issue_date, m3, CASE code
        WHEN 'AGUA' THEN 5000 + 1000 * greatest(m3 - 30, 0)
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, issue_date) % 6 = 0 THEN 150000 END
    END AS amount
    FROM metered JOIN (SELECT DISTINCT property_id, code FROM charges WHERE active) USING (property_id)
)
SELECT property_id, issue_date,
    (SELECT highest FROM taken) + row_number() OVER (ORDER BY issue_date, property_id) AS invoice_id,
    issue_date + 15 AS due_date, 'PENDIENTE' AS status, m3::DECIMAL(22, 3) AS m3,
    count(*)::INTEGER AS line_count, sum(amount)::DECIMAL(16, 2) AS total
FROM lines WHERE amount IS NOT NULL GROUP BY property_id, issue_date, m3
