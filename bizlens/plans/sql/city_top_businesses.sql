-- Top ten businesses by mean stars per (state, normalised city), at least 5 reviews.
WITH r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars
           FROM (SELECT DISTINCT review_id, business_id, stars FROM review) WHERE stars IS NOT NULL
           GROUP BY business_id HAVING count(*) >= 5),
b AS (SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city FROM business),
j AS (SELECT b.state, b.city, b.business_id, r.reviews, r.avg_stars,
             row_number() OVER (PARTITION BY b.state, b.city ORDER BY r.avg_stars DESC, r.reviews DESC, b.business_id) AS rank
      FROM b JOIN r ON b.business_id = r.business_id WHERE b.state IS NOT NULL AND b.city IS NOT NULL)
SELECT state, city, CAST(rank AS INTEGER) AS rank, business_id, reviews, avg_stars FROM j WHERE rank <= 10
