SELECT review_id, business_id, stars, text,
       list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS toks
FROM (SELECT DISTINCT review_id, business_id, stars, text FROM review)
