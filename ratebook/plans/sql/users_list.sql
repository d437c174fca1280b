-- Portal users with the name of their person.
SELECT user_id, login, user_role, full_name FROM portal_users JOIN persons USING (person_id)
