-- Each user's requests in sessions that end with a pause of more than five minutes.
WITH marked AS (
    SELECT *,
        received_at > lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) + INTERVAL 5 MINUTE AS breaks
    FROM (SELECT DISTINCT * FROM payment_requests WHERE user_id <> 0)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY received_at) AS session_no FROM marked
)
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS request_count,
    count(DISTINCT nullif(invoice_id, 0)) AS invoice_count
FROM numbered GROUP BY user_id, session_no
