-- Weekend reviews per state and city, with the largest review count and stars among them.
WITH b AS ({typed_business}), r AS ({typed_review}),
wr AS (
  SELECT * FROM r
  WHERE regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$')
    AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
    AND dayofweek(TRY_CAST(substr(date, 1, 10) AS DATE)) IN (0, 6))
SELECT b.state, b.city, count(*) AS weekend_reviews,
       max(TRY_CAST(b.review_count AS BIGINT)) AS max_review_count, max(wr.stars) AS max_review_stars
FROM wr JOIN b ON wr.business_id = b.business_id
GROUP BY b.state, b.city
