-- All pairs of businesses within 200 metres (haversine, R = 6371.0088 km).
WITH src AS (SELECT business_id, is_open, latitude, longitude FROM business),
b AS (SELECT DISTINCT ON (business_id) business_id, latitude, longitude FROM src
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(longitude AS VARCHAR)) NOT LIKE '%nan%'),
d AS (
  SELECT x.business_id AS business_a, y.business_id AS business_b,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(y.latitude) - radians(x.latitude)) / 2), 2)
           + cos(radians(x.latitude)) * cos(radians(y.latitude)) * pow(sin((radians(y.longitude) - radians(x.longitude)) / 2), 2)))) AS distance_km
  FROM b x JOIN b y ON x.business_id < y.business_id)
SELECT * FROM d WHERE distance_km <= 0.2
