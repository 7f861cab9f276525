-- One row per unordered listed pair, with mutual and both_known flags.
WITH l AS ({_friend_lists}),
ids AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(DISTINCT src) = 2 AS mutual,
       bool_or(dst IN (SELECT user_id FROM ids)) AS both_known
FROM l GROUP BY 1, 2
