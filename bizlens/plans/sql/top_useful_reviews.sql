-- Per business, the three reviews with the most useful votes.
WITH r AS (SELECT DISTINCT review_id, business_id, useful FROM review WHERE useful IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY useful DESC, review_id) AS rank FROM r)
SELECT business_id, CAST(rank AS INTEGER) AS rank, review_id, useful FROM k WHERE rank <= 3
