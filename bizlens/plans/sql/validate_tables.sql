-- Null keys, duplicate keys, orphan references and malformed dates per table.
WITH bid AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL),
uid AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
SELECT 'business' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE business_id IS NULL) AS violations FROM business
UNION ALL SELECT 'users', 'null_key', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'review', 'null_key', count(*) FILTER (WHERE review_id IS NULL) FROM review
UNION ALL SELECT 'photo', 'null_key', count(*) FILTER (WHERE photo_id IS NULL) FROM photo
UNION ALL SELECT 'business', 'duplicate_key', count(business_id) - count(DISTINCT business_id) FROM business
UNION ALL SELECT 'users', 'duplicate_key', count(user_id) - count(DISTINCT user_id) FROM users
UNION ALL SELECT 'review', 'duplicate_key', count(review_id) - count(DISTINCT review_id) FROM review
UNION ALL SELECT 'photo', 'duplicate_key', count(photo_id) - count(DISTINCT photo_id) FROM photo
UNION ALL SELECT 'review', 'orphan_business', count(*) FROM review WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bid)
UNION ALL SELECT 'tip', 'orphan_business', count(*) FROM tip WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bid)
UNION ALL SELECT 'photo', 'orphan_business', count(*) FROM photo WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bid)
UNION ALL SELECT 'checkin', 'orphan_business', count(*) FROM checkin WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bid)
UNION ALL SELECT 'review', 'orphan_user', count(*) FROM review WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM uid)
UNION ALL SELECT 'tip', 'orphan_user', count(*) FROM tip WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM uid)
UNION ALL SELECT 'review', 'malformed_date', count(*) FROM review
  WHERE date IS NOT NULL AND NOT (regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        AND TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
UNION ALL SELECT 'tip', 'malformed_date', count(*) FROM tip
  WHERE date IS NOT NULL AND NOT (regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        AND TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
