-- Per category and review year: businesses reviewed, reviews and mean stars.
WITH b AS (
  SELECT DISTINCT ON (business_id) business_id,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(categories, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
           lambda x: x <> '')) AS cats
  FROM business),
r AS (SELECT business_id, stars, year(day) AS year FROM (
        SELECT DISTINCT review_id, business_id, stars,
          CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
        FROM review) WHERE day IS NOT NULL),
c AS (SELECT business_id, unnest(cats) AS category FROM b)
SELECT c.category, CAST(r.year AS INTEGER) AS year, count(DISTINCT r.business_id) AS businesses,
       count(*) AS reviews, avg(r.stars) AS avg_stars
FROM r JOIN c ON r.business_id = c.business_id
GROUP BY c.category, r.year
