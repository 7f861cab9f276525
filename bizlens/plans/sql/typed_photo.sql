-- The typed photo table, columns in table order.
SELECT caption, photo_id, business_id, label FROM photo
