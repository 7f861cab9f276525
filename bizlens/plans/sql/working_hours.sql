-- Hours worked per weekday by open businesses: (pmod(close - open - 1, 1440) + 1) / 60.
WITH b AS ({typed_business}),
w AS (
  SELECT business_id,
         list_transform([Monday, Tuesday, Wednesday, Thursday, Friday, Saturday, Sunday], lambda t:
           CASE WHEN regexp_matches(t, '^([01]?\d|2[0-3]):([0-5]?\d)-([01]?\d|2[0-3]):([0-5]?\d)$') THEN
             ((((CAST(split_part(split_part(t, '-', 2), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(split_part(t, '-', 2), ':', 2) AS INTEGER))
                - (CAST(split_part(split_part(t, '-', 1), ':', 1) AS INTEGER) * 60
                 + CAST(split_part(split_part(t, '-', 1), ':', 2) AS INTEGER)) - 1) % 1440 + 1440) % 1440 + 1) / 60.0
           END) AS h
  FROM b WHERE is_open = 1)
SELECT business_id, h[1] AS Monday_work_hours, h[2] AS Tuesday_work_hours,
       h[3] AS Wednesday_work_hours, h[4] AS Thursday_work_hours, h[5] AS Friday_work_hours,
       h[6] AS Saturday_work_hours, h[7] AS Sunday_work_hours
FROM w
