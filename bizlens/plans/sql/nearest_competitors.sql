-- Per open business: its five nearest open businesses with a category in common (haversine, R = 6371.0088 km).
WITH b AS (
  SELECT DISTINCT business_id, latitude AS lat, longitude AS lon, stars,
         list_distinct(list_filter(list_transform(string_split(coalesce(categories, ''), ','), lambda x: trim(x)), lambda x: x <> '')) AS cats
  FROM business WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(longitude AS VARCHAR)) NOT LIKE '%nan%'),
p AS (
  SELECT x.business_id, y.business_id AS competitor_id,
         round(2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(y.lat) - radians(x.lat)) / 2), 2)
           + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin((radians(y.lon) - radians(x.lon)) / 2), 2)))), 3) AS distance_km,
         len(list_intersect(x.cats, y.cats)) AS shared_categories, x.stars - y.stars AS stars_lead
  FROM b x JOIN b y ON x.business_id <> y.business_id AND list_has_any(x.cats, y.cats)),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS rank FROM p)
SELECT business_id, rank, competitor_id, distance_km, shared_categories, stars_lead FROM r WHERE rank <= 5
