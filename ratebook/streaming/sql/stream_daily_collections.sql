-- Payments per day, zone and channel.
SELECT paid_at::DATE AS paid_on, coalesce(zone_name, '(unknown)') AS zone_name,
    if(upper(trim(medium, ' ')) = 'WEB', 'web', 'feed') AS channel,
    count(*) AS payment_count, sum(amount)::DECIMAL(26, 2) AS amount
FROM payments LEFT JOIN properties USING (property_id) GROUP BY ALL
