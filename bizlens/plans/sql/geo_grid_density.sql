-- Businesses, open businesses, reviews and mean stars per tenth-of-a-degree cell.
WITH src AS (SELECT business_id, is_open, latitude, longitude FROM business),
b AS (SELECT DISTINCT ON (business_id) business_id, is_open,
                  TRY_CAST(floor(latitude * 10) AS INTEGER) AS lat_cell, TRY_CAST(floor(longitude * 10) AS INTEGER) AS lon_cell
           FROM src WHERE latitude IS NOT NULL AND longitude IS NOT NULL
             AND lower(CAST(latitude AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(longitude AS VARCHAR)) NOT LIKE '%nan%'),
r AS (SELECT DISTINCT review_id, business_id, stars FROM review),
per AS (SELECT b.business_id, b.is_open, b.lat_cell, b.lon_cell, count(r.review_id) AS n, sum(r.stars) AS s, count(r.stars) AS k
        FROM b LEFT JOIN r ON b.business_id = r.business_id GROUP BY 1, 2, 3, 4)
SELECT lat_cell, lon_cell, count(*) AS businesses, count(*) FILTER (WHERE is_open = 1) AS open_businesses,
       CAST(sum(n) AS BIGINT) AS reviews, sum(s) / sum(k) AS avg_stars
FROM per GROUP BY lat_cell, lon_cell
