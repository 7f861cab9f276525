-- The typed checkin table: each date list kept as one text value.
SELECT business_id, date FROM checkin
