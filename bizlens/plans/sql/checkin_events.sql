-- One row per valid check-in time.
WITH e AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS e FROM checkin)
SELECT business_id, TRY_STRPTIME(e, '%Y-%m-%d %H:%M:%S') AS checkin_ts FROM e
WHERE regexp_matches(e, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') AND TRY_STRPTIME(e, '%Y-%m-%d %H:%M:%S') IS NOT NULL
