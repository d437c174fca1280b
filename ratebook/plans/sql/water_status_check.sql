-- Properties whose water status disagrees with their open cuts, or that have several.
WITH open_cuts AS (
    SELECT property_id, min(o.ordered_at) AS cut_at, count(*) AS cuts
    FROM (SELECT property_id, unnest(service_orders) AS o FROM properties)
    WHERE o.kind = 'CORTE' AND o.status = 'ABIERTA' GROUP BY ALL
)
SELECT property_id, parcel, water_status, if(cuts > 0, 'CORTADO', 'ACTIVO') AS expected_status,
    coalesce(cuts, 0) AS open_cuts
FROM properties LEFT JOIN open_cuts USING (property_id)
WHERE water_status <> expected_status OR cuts > 1
