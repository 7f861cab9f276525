-- Reviews, photos, tips and check-ins of known businesses, with author names.
WITH items AS (
  SELECT business_id, 'review' AS kind, review_id AS item_id, user_id, date, text FROM review
  UNION ALL SELECT business_id, 'photo', photo_id, NULL, NULL, caption FROM photo
  UNION ALL SELECT business_id, 'tip', NULL, user_id, date, text FROM tip
  UNION ALL SELECT business_id, 'checkin', NULL, NULL, date, NULL FROM checkin
),
names AS (SELECT user_id, any_value(name) AS user_name FROM users GROUP BY user_id)
SELECT i.business_id, i.kind, i.item_id, i.user_id, n.user_name, i.date, i.text
FROM items i LEFT JOIN names n ON i.user_id = n.user_id
WHERE i.business_id IN (SELECT business_id FROM business)
