-- Open businesses serving at Saturday 01:30, counting Friday hours past midnight.
WITH h AS ({hours_intervals}),
open_ids AS (SELECT DISTINCT ON (business_id) business_id, name, city FROM ({typed_business}) WHERE is_open = 1),
sat AS (SELECT business_id FROM h WHERE day = 'Saturday'
          AND (all_day OR (open_minute < close_minute AND open_minute <= 90 AND 90 < close_minute)
               OR (close_minute < open_minute AND open_minute <= 90))),
fri AS (SELECT business_id FROM h WHERE day = 'Friday' AND close_minute < open_minute AND 90 < close_minute)
SELECT o.business_id, o.name, o.city,
       CASE WHEN o.business_id IN (SELECT business_id FROM sat) THEN 'same_day' ELSE 'previous_day' END AS via
FROM open_ids o
WHERE o.business_id IN (SELECT business_id FROM sat) OR o.business_id IN (SELECT business_id FROM fri)
