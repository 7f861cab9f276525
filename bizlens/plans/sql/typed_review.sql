-- The typed review table: stars truncated to int, vote counts narrowed to int.
SELECT review_id, user_id, business_id, TRY_CAST(trunc(stars) AS INTEGER) AS stars, date, text,
       TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
       TRY_CAST(cool AS INTEGER) AS cool
FROM review
