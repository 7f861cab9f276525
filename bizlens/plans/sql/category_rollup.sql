-- Businesses and reviews by state, city and category with subtotals.
WITH b AS (
  SELECT DISTINCT ON (business_id) business_id, state, city,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(categories, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
           lambda x: x <> '')) AS cats
  FROM business),
n AS (SELECT b.business_id, b.state, b.city, b.cats, count(r.review_id) AS reviews
      FROM b LEFT JOIN (SELECT DISTINCT review_id, business_id FROM review) r ON b.business_id = r.business_id
      GROUP BY b.business_id, b.state, b.city, b.cats),
c AS (SELECT state, city, unnest(cats) AS category, reviews FROM n)
SELECT 3 AS level, state, city, category, count(*) AS businesses, CAST(sum(reviews) AS BIGINT) AS reviews FROM c GROUP BY state, city, category
UNION ALL SELECT 2, state, city, NULL, count(*), CAST(sum(reviews) AS BIGINT) FROM n GROUP BY state, city
UNION ALL SELECT 1, state, NULL, NULL, count(*), CAST(sum(reviews) AS BIGINT) FROM n GROUP BY state
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), CAST(sum(reviews) AS BIGINT) FROM n
