-- One row per review_id.
SELECT DISTINCT * FROM review
