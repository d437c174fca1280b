-- Each reconnection with its outcome, and the invoice of November 2025 that bills its fee.
WITH orders AS (
    SELECT property_id, o.kind, o.status, o.ordered_at
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
), reconnections AS (
    SELECT property_id, ordered_at::DATE AS reconnected_on FROM orders
    WHERE kind = 'RECONEXION' AND ordered_at IS NOT NULL
    UNION
    SELECT property_id, DATE '2025-11-01' FROM orders
    WHERE kind = 'CORTE' AND status = 'ABIERTA'
      AND property_id NOT IN (SELECT property_id FROM invoices WHERE status = 'PENDIENTE' AND due_date < '2025-11-01')
), dated AS (
    SELECT property_id, reconnected_on, registered_on,
        make_date(2025, 11, least(day(registered_on), 30)) AS billing_day,
        lead(reconnected_on, 1, DATE '9999-12-31') OVER (PARTITION BY property_id ORDER BY reconnected_on) AS next_on
    FROM reconnections JOIN properties USING (property_id)
), fee_lines AS (
    FROM (SELECT property_id, issue_date, status, unnest(line_items) AS item FROM invoices)
    WHERE status <> 'ANULADA' AND item.code = 'RECONEXION'
), reviewed AS (
    SELECT *, CASE
        WHEN reconnected_on < '2024-11-01' THEN 'too_old'
        WHEN EXISTS (
            FROM fee_lines WHERE property_id = r.property_id AND issue_date >= reconnected_on AND issue_date < next_on
        ) THEN 'already_billed'
        WHEN billing_day < greatest(reconnected_on, registered_on)
            OR EXISTS (FROM invoices WHERE property_id = r.property_id AND issue_date = billing_day) THEN 'deferred'
        ELSE 'billed'
    END AS outcome
    FROM dated r
), deltas AS (
    SELECT property_id, moved_at::DATE AS moved_on, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), billed AS (
    SELECT property_id, outcome, billing_day AS issue_date, count(*) AS fees, (
        SELECT coalesce(sum(delta), 0) FROM deltas d
        WHERE d.property_id = r.property_id
          AND moved_on > make_date(2025, 10, day(registered_on)) AND moved_on <= billing_day) AS m3
    FROM reviewed r WHERE outcome = 'billed' GROUP BY property_id, outcome, registered_on, billing_day
), charges AS (
    SELECT DISTINCT property_id, c.code FROM (SELECT property_id, unnest(charges) AS c FROM properties) WHERE c.active
), issued AS (
    SELECT property_id, outcome, issue_date, 30000 AS fee, 30000 * fees + coalesce(sum(CASE code
        WHEN 'AGUA' THEN 5000 + 1000 * greatest(m3 - 30, 0)
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, issue_date) % 6 = 0 THEN 150000 END
    END), 0) AS total
    FROM billed JOIN properties USING (property_id) LEFT JOIN charges USING (property_id)
    GROUP BY property_id, outcome, issue_date, fees
)
SELECT property_id, reconnected_on, outcome, issue_date, fee::DECIMAL(16, 2) AS fee,
    total::DECIMAL(16, 2) AS invoice_total
FROM reviewed LEFT JOIN issued USING (property_id, outcome)
