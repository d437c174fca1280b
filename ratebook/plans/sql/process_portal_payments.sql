-- The outcome of every distinct portal request.
WITH checked AS (
    SELECT r.request_id, r.received_at, r.user_id, r.invoice_id, i.property_id, i.total,
        coalesce(nullif(r.medium, ''), 'WEB') AS medium,
        coalesce(nullif(r.receipt_ref, ''), 'PAGO_PORTAL_WEB') AS receipt_ref,
        CASE
            WHEN coalesce(r.user_id, 0) = 0 OR coalesce(r.invoice_id, 0) = 0 THEN 'invalid'
            WHEN length(r.medium) > 32 OR length(r.receipt_ref) > 64 THEN 'too_long'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN i.invoice_id IS NULL THEN 'unknown_invoice'
            WHEN NOT coalesce(list_contains(u.parcels, p.parcel), false) THEN 'not_visible'
            WHEN i.status <> 'PENDIENTE' THEN 'not_pending'
        END AS refusal
    FROM (SELECT DISTINCT * FROM payment_requests) r
    LEFT JOIN portal_users u ON u.user_id = r.user_id
    LEFT JOIN invoices i ON i.invoice_id = r.invoice_id
    LEFT JOIN properties p ON p.property_id = i.property_id
), decided AS (
    SELECT *, coalesce(refusal, if(
        row_number() OVER (PARTITION BY invoice_id, refusal ORDER BY received_at, request_id) = 1,
        'accepted', 'already_paid')) AS outcome
    FROM checked
)
SELECT request_id, user_id, invoice_id, medium, receipt_ref, outcome, if(outcome = 'accepted', total, NULL) AS amount
FROM decided
