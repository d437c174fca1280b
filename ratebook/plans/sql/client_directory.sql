-- Every person with each parcel they own now and each of their users.
WITH directory AS (
    SELECT person_id, document, full_name, parcel, user_id, login, user_role
    FROM persons
    LEFT JOIN (
        SELECT DISTINCT person_id, parcel FROM ownerships JOIN properties USING (property_id) WHERE end_date IS NULL
    ) USING (person_id)
    LEFT JOIN portal_users USING (person_id)
)
SELECT * FROM directory
