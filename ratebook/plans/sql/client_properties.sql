-- The properties that each user sees, with their pending debt.
WITH seen AS (
    SELECT user_id, p.*
    FROM (SELECT DISTINCT user_id, unnest(parcels) AS parcel FROM portal_users) JOIN properties p USING (parcel)
)
SELECT user_id, property_id, parcel, zone_name, land_use, registered_on,
    sum(if(status = 'PENDIENTE', total, 0))::DECIMAL(26, 2) AS pending_debt
FROM seen LEFT JOIN invoices USING (property_id) GROUP BY ALL
