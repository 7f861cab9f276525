-- Each business row with each of its photos; businesses without photos kept.
WITH b AS ({typed_business})
SELECT p.photo_id, p.caption, p.label, b.categories, b.RestaurantsTableService, b.review_count, b.GoodForKids
FROM b LEFT JOIN photo p ON b.business_id = p.business_id
