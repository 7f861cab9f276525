-- Per known business: check-ins that its stated hours cover, miss, or say nothing about.
WITH e AS (
  SELECT business_id, checkin_ts, isodow(checkin_ts) AS d, hour(checkin_ts) * 60 + minute(checkin_ts) AS m
  FROM ({checkin_events}) WHERE business_id IN (SELECT business_id FROM business)),
h AS (
  SELECT *, list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day) AS d
  FROM ({hours_intervals})),
s AS (
  SELECT e.business_id,
         coalesce(own.all_day OR (own.overnight AND e.m >= own.open_minute)
                  OR (NOT own.overnight AND e.m >= own.open_minute AND e.m < own.close_minute), false)
         OR coalesce(prev.overnight AND e.m < prev.close_minute, false) AS is_open,
         own.business_id IS NOT NULL AS is_known
  FROM e
  LEFT JOIN h own ON own.business_id = e.business_id AND own.d = e.d
  LEFT JOIN h prev ON prev.business_id = e.business_id AND prev.d % 7 + 1 = e.d)
SELECT business_id, count(*) FILTER (is_open) AS checkins_open, count(*) FILTER (NOT is_open AND is_known) AS checkins_closed,
       count(*) FILTER (NOT is_open AND NOT is_known) AS checkins_unknown,
       count(*) FILTER (NOT is_open AND is_known) / nullif(count(*) FILTER (is_open OR is_known), 0) AS closed_share
FROM s GROUP BY business_id
