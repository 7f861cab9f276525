-- Per whole star level and term: occurrences and reviews containing it.
WITH t AS (SELECT review_id, CAST(stars AS INTEGER) AS stars, unnest(toks) AS term FROM ({_review_tokens})
           WHERE stars IN (1.0, 2.0, 3.0, 4.0, 5.0))
SELECT stars, term, count(*) AS occurrences, count(DISTINCT review_id) AS documents FROM t GROUP BY stars, term
