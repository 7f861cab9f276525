-- Individual categories and the number of business rows carrying each.
WITH pieces AS (
  SELECT list_distinct(list_filter(
           list_transform(string_split(coalesce(categories, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
           lambda x: x <> '')) AS cats
  FROM business)
SELECT c AS category, count(*) AS business_count FROM pieces, unnest(cats) AS t(c) GROUP BY c
