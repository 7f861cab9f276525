-- Each user with each elite year; never-elite users once with a NULL year.
WITH u AS ({typed_users})
SELECT y AS elite_user_year, user_id, name
FROM (SELECT user_id, name, CASE WHEN len(elite) = 0 THEN [NULL::INTEGER] ELSE elite END AS ys FROM u),
     unnest(ys) AS t(y)
