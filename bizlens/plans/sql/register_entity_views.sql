-- Row and column counts of the six typed tables.
SELECT 'business' AS view_name, count(*) AS row_count, 37 AS column_count FROM business
UNION ALL SELECT 'users', count(*), 23 FROM users
UNION ALL SELECT 'review', count(*), 9 FROM review
UNION ALL SELECT 'tip', count(*), 5 FROM tip
UNION ALL SELECT 'photo', count(*), 4 FROM photo
UNION ALL SELECT 'checkin', count(*), 2 FROM checkin
