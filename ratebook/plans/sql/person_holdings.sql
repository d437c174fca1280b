-- What each person owns now, with co-owners and properties held.
SELECT person_id, property_id, document, parcel, fiscal_value, min(start_date) AS owned_since,
    count(*) OVER (PARTITION BY property_id) - 1 AS co_owners, count(*) OVER (PARTITION BY person_id) AS properties_held
FROM ownerships JOIN persons USING (person_id) JOIN properties USING (property_id)
WHERE end_date IS NULL GROUP BY person_id, property_id, document, parcel, fiscal_value
