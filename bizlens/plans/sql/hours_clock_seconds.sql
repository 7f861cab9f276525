-- Opening and closing clock times in seconds after midnight, and their signed difference.
WITH h AS ({hours_intervals}),
o AS (SELECT DISTINCT ON (business_id) business_id FROM ({typed_business}) WHERE is_open = 1)
SELECT h.business_id, h.day, h.open_minute * 60 AS open_seconds, h.close_minute * 60 AS close_seconds,
       (h.close_minute - h.open_minute) * 60 AS span_seconds
FROM h JOIN o ON h.business_id = o.business_id
