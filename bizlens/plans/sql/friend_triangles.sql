-- Degree, triangles and clustering coefficient per user of the friend graph.
WITH e AS ({_graph_edges}),
adj AS (SELECT a AS u, b AS v FROM e UNION ALL SELECT b, a FROM e),
deg AS (SELECT u AS id, count(*) AS d FROM adj GROUP BY u),
tri AS (SELECT x.u AS id, count(*) AS t FROM adj x JOIN adj y ON x.u = y.u AND x.v < y.v
        JOIN e ON e.a = x.v AND e.b = y.v GROUP BY x.u),
ids AS (SELECT DISTINCT user_id AS id FROM users WHERE user_id IS NOT NULL)
SELECT ids.id AS user_id, coalesce(deg.d, 0) AS degree, coalesce(tri.t, 0) AS triangles,
       CASE WHEN coalesce(deg.d, 0) >= 2 THEN coalesce(tri.t, 0) / (deg.d * (deg.d - 1) / 2.0) END AS clustering
FROM ids LEFT JOIN deg ON ids.id = deg.id LEFT JOIN tri ON ids.id = tri.id
