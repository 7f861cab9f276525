-- The hundred most frequent review terms (exact counts).
WITH t AS (SELECT unnest(toks) AS term FROM ({_review_tokens}))
SELECT term, count(*) AS occurrences FROM t GROUP BY term ORDER BY occurrences DESC, term LIMIT 100
