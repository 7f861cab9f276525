-- Check-ins per business, weekday (1 = Monday) and hour.
SELECT business_id, CAST(isodow(checkin_ts) AS INTEGER) AS weekday, CAST(hour(checkin_ts) AS INTEGER) AS hour, count(*) AS checkins
FROM ({checkin_events}) GROUP BY 1, 2, 3
