-- The typed tip table: compliment_count narrowed to int.
SELECT user_id, business_id, text, date, TRY_CAST(compliment_count AS INTEGER) AS compliment_count
FROM tip
