-- The water ledger after billing July to November 2025 by periods, and December from the counters.
WITH meters AS (
    SELECT DISTINCT property_id, parcel, m.serial AS meter_serial
    FROM (SELECT property_id, parcel, unnest(meters) AS m FROM properties) WHERE m.serial IS NOT NULL
), movements AS (
    SELECT false AS is_staged, property_id, meter_serial, moved_at, movement_id AS turn, type_code, m3
    FROM meter_movements
    UNION ALL
    SELECT true, property_id, m.meter_serial, op_date::TIMESTAMP, row_id, type_code, m3
    FROM staged_rows s JOIN meters m USING (parcel)
    WHERE row_kind = 'movement' AND op_date IS NOT NULL AND m3 IS NOT NULL AND type_code IN (1, 2, 3)
      AND NOT EXISTS (
        FROM meter_movements v
        WHERE v.property_id = m.property_id AND v.meter_serial = m.meter_serial AND v.moved_at = s.op_date::TIMESTAMP)
), deltas AS MATERIALIZED (
    SELECT merged, property_id, moved_at::DATE AS moved_on, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER same_meter
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM movements JOIN (VALUES (false), (true)) states(merged) ON merged OR NOT is_staged
    WINDOW same_meter AS (PARTITION BY merged, property_id, meter_serial, type_code ORDER BY moved_at, turn)
), openings AS (
    SELECT property_id, opened_on, coalesce(sum(delta) FILTER (NOT merged AND moved_on <= opened_on), 0) AS opening_m3,
        coalesce(sum(delta) FILTER (merged), 0) AS consumed
    FROM properties
    LEFT JOIN (SELECT property_id, max(issue_date) AS opened_on FROM invoices GROUP BY ALL) USING (property_id)
    LEFT JOIN deltas USING (property_id) GROUP BY ALL
), charges AS (
    SELECT DISTINCT property_id, c.code FROM (SELECT property_id, unnest(charges) AS c FROM properties) WHERE c.active
), due AS (
    SELECT property_id, registered_on, area_m2, fiscal_value, d::DATE AS issue_date,
        last_day(d - INTERVAL 1 MONTH) AS previous_month_end,
        previous_month_end - greatest(day(previous_month_end) - day(registered_on), 0)::INTEGER AS previous_day
    FROM properties p, generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
      AND NOT EXISTS (FROM invoices i WHERE i.property_id = p.property_id AND i.issue_date = d)
), charged AS (
    SELECT property_id, issue_date, previous_day, bool_or(code = 'AGUA') AS has_water, sum(CASE code
        WHEN 'AGUA' THEN 5000
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, issue_date) % 6 = 0 THEN 150000 END
    END) AS fixed
    FROM due LEFT JOIN charges USING (property_id) GROUP BY property_id, issue_date, previous_day
), stored_orders AS (
    SELECT property_id, o.kind, o.status, o.ordered_at
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
), orders AS (
    FROM stored_orders
    UNION
    SELECT property_id, 'RECONEXION', 'ABIERTA', TIMESTAMP '2025-11-01' FROM stored_orders
    WHERE kind = 'CORTE' AND status = 'ABIERTA'
      AND property_id NOT IN (SELECT property_id FROM invoices WHERE status = 'PENDIENTE' AND due_date < '2025-11-01')
      AND property_id NOT IN (SELECT property_id FROM charged WHERE fixed NOT NULL AND issue_date + 15 < '2025-11-01')
), reconnections AS (
    SELECT *, lead(day, 1, DATE '9999-12-31') OVER (PARTITION BY property_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT property_id, ordered_at::DATE AS day FROM orders WHERE kind = 'RECONEXION') WHERE day NOT NULL
), unbilled_fees AS (
    FROM reconnections r WHERE day >= '2024-11-01' AND NOT EXISTS (
        FROM (SELECT property_id, issue_date, status, unnest(line_items) AS item FROM invoices)
        WHERE property_id = r.property_id AND status <> 'ANULADA' AND item.code = 'RECONEXION'
          AND issue_date >= day AND issue_date < next_day)
), with_fees AS (
    SELECT *, (
        SELECT 30000 * count(*) FROM unbilled_fees f
        WHERE f.property_id = charged.property_id AND day <= issue_date AND month(issue_date) = 11) AS fees
    FROM charged
), issued AS (
    SELECT property_id, issue_date, opened_on, has_water, coalesce(fixed, 0) + fees AS fixed_total,
        coalesce(sum(delta) FILTER (NOT merged AND moved_on > previous_day AND moved_on <= issue_date), 0) AS period_m3,
        coalesce(sum(delta) FILTER (merged AND moved_on <= issue_date), 0) - any_value(opening_m3) AS since_opening
    FROM with_fees JOIN openings USING (property_id) LEFT JOIN deltas USING (property_id)
    WHERE (fixed IS NOT NULL OR fees > 0) AND (month(issue_date) < 12 OR coalesce(issue_date > opened_on, true))
    GROUP BY property_id, issue_date, opened_on, has_water, fixed, fees
), volumes AS (
    SELECT *, if(month(issue_date) < 12, period_m3, since_opening - sum(
        if(month(issue_date) = 12 OR issue_date < opened_on, 0, period_m3)) OVER (PARTITION BY property_id)) AS priced
    FROM issued
), entries AS (
    SELECT property_id, opened_on AS issue_date, opening_m3 AS m3, NULL AS total FROM openings
    UNION ALL
    SELECT property_id, issue_date, if(issue_date < opened_on, 0, priced),
        fixed_total + if(has_water, 1000 * greatest(priced - 30, 0), 0)
    FROM volumes
)
SELECT property_id, (row_number() OVER in_order - 1)::INTEGER AS entry_no, issue_date, m3::DECIMAL(22, 3) AS m3,
    total::DECIMAL(16, 2) AS total, (sum(m3) OVER in_order)::DECIMAL(22, 3) AS billed_to_date,
    (consumed - billed_to_date)::DECIMAL(22, 3) AS unbilled_m3
FROM entries JOIN openings USING (property_id)
WINDOW in_order AS (PARTITION BY property_id ORDER BY total IS NOT NULL, issue_date)
