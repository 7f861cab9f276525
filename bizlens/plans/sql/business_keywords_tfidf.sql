-- Each business's ten top review terms by tf * ln(N / df).
WITH t AS (SELECT business_id, unnest(toks) AS term FROM ({_review_tokens})),
c AS (SELECT business_id, term, count(*) AS occ FROM t GROUP BY 1, 2),
l AS (SELECT business_id, sum(occ) AS len FROM c GROUP BY 1),
d AS (SELECT term, count(*) AS df FROM c GROUP BY 1),
n AS (SELECT count(*) AS n FROM l),
s AS (SELECT c.business_id, c.term, (c.occ / l.len) * ln(n.n / d.df) AS score
      FROM c JOIN l USING (business_id) JOIN d USING (term), n),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS rank FROM s WHERE score > 0)
SELECT business_id, CAST(rank AS INTEGER) AS rank, term, score FROM r WHERE rank <= 10
