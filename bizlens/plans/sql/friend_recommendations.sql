-- Up to five non-friends per user sharing at least two friends.
WITH e AS ({_graph_edges}),
adj AS (SELECT a AS u, b AS v FROM e UNION ALL SELECT b, a FROM e),
c AS (SELECT x.u AS user_id, y.v AS candidate_id, count(*) AS common_friends
      FROM adj x JOIN adj y ON x.v = y.u WHERE x.u <> y.v GROUP BY 1, 2 HAVING count(*) >= 2),
f AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.u = c.user_id AND adj.v = c.candidate_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, common_friends FROM r WHERE rank <= 5
