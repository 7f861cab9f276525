-- Days with usable hours and their weekly total per open business.
WITH b AS (SELECT DISTINCT ON (business_id) business_id FROM ({typed_business}) WHERE is_open = 1),
h AS ({hours_intervals})
SELECT b.business_id, CAST(count(h.hours) AS INTEGER) AS days_open, coalesce(sum(h.hours), 0.0) AS weekly_hours
FROM b LEFT JOIN h ON b.business_id = h.business_id
GROUP BY b.business_id
