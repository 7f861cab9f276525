-- Per elite year: elite users and review volume/stars of elite users against everyone else.
WITH u AS (SELECT DISTINCT ON (user_id) user_id,
             list_distinct(list_filter(list_transform(regexp_extract_all(coalesce(elite, ''), '(\d+)', 1),
                                                      lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL)) AS years
           FROM users),
e AS (SELECT DISTINCT user_id, unnest(years) AS year FROM u),
y AS (SELECT year, count(*) AS elite_users FROM e GROUP BY year),
r AS (SELECT review_id, user_id, stars, year(day) AS year FROM (
        SELECT DISTINCT review_id, user_id, stars,
          CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
        FROM review) WHERE day IS NOT NULL),
f AS (SELECT r.year, r.stars, e.user_id IS NOT NULL AS is_elite FROM r LEFT JOIN e ON r.user_id = e.user_id AND r.year = e.year)
SELECT CAST(y.year AS INTEGER) AS year, y.elite_users,
       count(f.year) FILTER (WHERE f.is_elite) AS elite_reviews,
       avg(f.stars) FILTER (WHERE f.is_elite) AS elite_avg_stars,
       count(f.year) FILTER (WHERE NOT f.is_elite) AS other_reviews,
       avg(f.stars) FILTER (WHERE NOT f.is_elite) AS other_avg_stars
FROM y LEFT JOIN f ON y.year = f.year
GROUP BY y.year, y.elite_users
