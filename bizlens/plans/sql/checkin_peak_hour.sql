-- Each business's busiest check-in hour (earliest on ties) and totals.
WITH h AS (SELECT business_id, CAST(hour(checkin_ts) AS INTEGER) AS hour, count(*) AS n FROM ({checkin_events}) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY business_id) AS total FROM h)
SELECT business_id, hour AS peak_hour, n AS peak_checkins, CAST(total AS BIGINT) AS total_checkins FROM k WHERE rn = 1
