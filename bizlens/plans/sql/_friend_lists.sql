SELECT DISTINCT src, dst FROM (
  SELECT user_id AS src,
         unnest(list_filter(list_transform(string_split(coalesce(friends, ''), ','),
                  lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')),
                lambda x: x <> '' AND x <> 'None')) AS dst
  FROM (SELECT DISTINCT ON (user_id) user_id, friends FROM users))
WHERE src <> dst
