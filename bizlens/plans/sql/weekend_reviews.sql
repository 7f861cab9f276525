-- Every review with its business's review count, stars, weekend hours, state and city.
WITH b AS ({typed_business}), r AS ({typed_review})
SELECT b.review_count, b.stars, b.Sunday, b.Saturday, r.text, b.state, b.city
FROM r LEFT JOIN b ON r.business_id = b.business_id
