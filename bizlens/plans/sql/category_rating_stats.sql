-- Per category: businesses, open businesses, reviews and mean review stars.
WITH b AS (
  SELECT DISTINCT ON (business_id) business_id, is_open,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(categories, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
           lambda x: x <> '')) AS cats
  FROM business),
c AS (SELECT business_id, is_open, unnest(cats) AS category FROM b),
r AS (SELECT DISTINCT review_id, business_id, stars FROM review)
SELECT c.category, count(DISTINCT c.business_id) AS businesses,
       count(DISTINCT c.business_id) FILTER (WHERE c.is_open = 1) AS open_businesses,
       count(r.review_id) AS reviews, avg(r.stars) AS avg_stars
FROM c LEFT JOIN r ON c.business_id = r.business_id
GROUP BY c.category
