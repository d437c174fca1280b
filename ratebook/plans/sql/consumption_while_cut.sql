-- Properties whose dials advanced after their open cut.
WITH open_cuts AS (
    SELECT property_id, min(o.ordered_at) AS cut_at, count(*) AS cuts
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
    WHERE o.kind = 'CORTE' AND o.status = 'ABIERTA' GROUP BY ALL
), per_meter AS (
    SELECT property_id, meter_serial, cut_at, count(*) AS readings, max(moved_at) AS last_read_at,
        last(m3 ORDER BY moved_at, movement_id) - first(m3 ORDER BY moved_at, movement_id) AS used
    FROM meter_movements JOIN open_cuts USING (property_id) WHERE type_code = 1 AND moved_at > cut_at GROUP BY ALL
)
SELECT property_id, parcel, cut_at, sum(readings)::BIGINT AS readings, max(last_read_at) AS last_read_at,
    sum(used)::DECIMAL(22, 3) AS m3_since_cut
FROM per_meter JOIN properties USING (property_id) GROUP BY ALL HAVING m3_since_cut > 0
