-- The staged tracking events.
SELECT event_id, user_id AS customer_id, ts AS occurred_at, ts::DATE AS occurred_date, event_type, props, value
FROM events
