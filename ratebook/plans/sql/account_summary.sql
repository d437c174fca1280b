-- Every user with the number of properties they see and the debt on them.
WITH seen AS (
    SELECT user_id, p.*
    FROM (SELECT DISTINCT user_id, unnest(parcels) AS parcel FROM portal_users) JOIN properties p USING (parcel)
)
SELECT user_id, count(DISTINCT property_id) AS property_count,
    sum(if(status = 'PENDIENTE', total, 0))::DECIMAL(26, 2) AS total_debt
FROM portal_users LEFT JOIN seen USING (user_id) LEFT JOIN invoices USING (property_id) GROUP BY ALL
