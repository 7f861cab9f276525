-- The ten businesses most alike by their reviewers, for each business.
WITH v AS (SELECT DISTINCT business_id, user_id FROM review WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS n FROM v GROUP BY 1),
p AS (
  SELECT a.business_id, b.business_id AS similar_business_id, count(*) AS shared_reviewers
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (
  SELECT p.*, shared_reviewers / (x.n + y.n - shared_reviewers)::DOUBLE AS similarity
  FROM p JOIN n x ON x.business_id = p.business_id JOIN n y ON y.business_id = similar_business_id)
SELECT business_id, CAST(rank AS INTEGER) AS rank, similar_business_id, shared_reviewers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_business_id) AS rank FROM s) WHERE rank <= 10
