-- Photos per business and label, and their share of the business's photos.
WITH c AS (SELECT business_id, label, count(*) AS photos FROM photo GROUP BY business_id, label)
SELECT business_id, label, photos, photos / sum(photos) OVER (PARTITION BY business_id) AS share FROM c
