-- One row per business and day whose hours text parses, with open/close minutes.
WITH b AS (SELECT DISTINCT ON (business_id) * FROM ({typed_business})),
d AS (
  SELECT business_id, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day,
         unnest([Monday, Tuesday, Wednesday, Thursday, Friday, Saturday, Sunday]) AS t
  FROM b),
m AS (
  SELECT business_id, day,
         CAST(split_part(split_part(t, '-', 1), ':', 1) AS INTEGER) * 60 + CAST(split_part(split_part(t, '-', 1), ':', 2) AS INTEGER) AS open_minute,
         CAST(split_part(split_part(t, '-', 2), ':', 1) AS INTEGER) * 60 + CAST(split_part(split_part(t, '-', 2), ':', 2) AS INTEGER) AS close_minute
  FROM d WHERE regexp_matches(t, '^([01]?\d|2[0-3]):([0-5]?\d)-([01]?\d|2[0-3]):([0-5]?\d)$'))
SELECT business_id, day, open_minute, close_minute, open_minute = close_minute AS all_day,
       close_minute < open_minute AS overnight,
       ((((close_minute - open_minute - 1) % 1440) + 1440) % 1440 + 1) / 60.0 AS hours
FROM m
