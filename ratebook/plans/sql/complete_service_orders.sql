-- Each open reconnection, those of 1 November 2025 included, with what had closed it by the 28th.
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
), stored_orders AS (
    SELECT property_id, o.kind, o.status, o.ordered_at
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
), orders AS (
    FROM stored_orders
    UNION
    SELECT property_id, 'RECONEXION', 'ABIERTA', TIMESTAMP '2025-11-01' FROM stored_orders
    WHERE kind = 'CORTE' AND status = 'ABIERTA'
      AND property_id NOT IN (SELECT property_id FROM invoices WHERE status = 'PENDIENTE' AND due_date < '2025-11-01')
), closings AS (
    SELECT property_id, moved_at AS closed_at, 'completed' AS outcome FROM movements WHERE type_code = 1
    QUALIFY m3 > lag(m3) OVER (PARTITION BY property_id, meter_serial ORDER BY moved_at, is_staged, turn)
    UNION ALL
    SELECT property_id, ordered_at, 'superseded' FROM orders WHERE kind = 'CORTE'
)
SELECT o.property_id, ordered_at, coalesce(c.outcome, 'waiting') AS outcome,
    if(closed_at IS NULL, 'ABIERTA', 'CERRADA') AS new_status, closed_at,
    (coalesce(closed_at::DATE, DATE '2025-11-28') - ordered_at::DATE)::INTEGER AS days_open
FROM orders o
LEFT JOIN closings c ON c.property_id = o.property_id AND closed_at > ordered_at AND closed_at < '2025-11-29'
WHERE kind = 'RECONEXION' AND status = 'ABIERTA' AND ordered_at < '2025-11-29'
QUALIFY row_number() OVER (PARTITION BY o.property_id, ordered_at ORDER BY closed_at, c.outcome) = 1
