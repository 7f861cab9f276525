-- Declared stars and review counts against the reviews, full outer.
WITH r AS (SELECT business_id, count(*) AS n, avg(stars) AS a FROM (SELECT DISTINCT review_id, business_id, stars FROM review) GROUP BY business_id),
b AS (SELECT DISTINCT ON (business_id) business_id, stars, review_count FROM business)
SELECT coalesce(b.business_id, r.business_id) AS business_id, b.business_id IS NOT NULL AS in_business,
       b.stars AS declared_stars, b.review_count AS declared_review_count,
       coalesce(r.n, 0) AS counted_reviews, r.a AS observed_avg_stars,
       b.stars - r.a AS stars_gap, coalesce(r.n, 0) - b.review_count AS count_gap
FROM b FULL OUTER JOIN r ON b.business_id = r.business_id
