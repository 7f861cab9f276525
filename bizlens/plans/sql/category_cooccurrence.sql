-- Businesses holding each unordered pair of different categories.
WITH b AS (
  SELECT DISTINCT ON (business_id) business_id,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(categories, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
           lambda x: x <> '')) AS cats
  FROM business),
c AS (SELECT business_id, unnest(cats) AS cat FROM b)
SELECT x.cat AS category_a, y.cat AS category_b, count(DISTINCT x.business_id) AS businesses
FROM c x JOIN c y ON x.business_id = y.business_id AND x.cat < y.cat
GROUP BY 1, 2
