-- Each review with its author's profile; repeated users or business rows multiply it.
WITH u AS ({typed_users}), r AS ({typed_review}), b AS ({typed_business})
SELECT u.name, r.stars, r.date, r.text, r.useful, r.funny, r.cool, u.friends,
       CASE WHEN u.elite IS NULL THEN NULL ELSE array_to_string(u.elite, ',') END AS elite,
       u.average_stars, u.compliment_hot, u.compliment_more, u.compliment_profile, u.compliment_cute,
       u.compliment_list, u.compliment_note, u.compliment_plain, u.compliment_cool, u.compliment_funny,
       u.compliment_writer, u.compliment_photos
FROM r LEFT JOIN u ON r.user_id = u.user_id LEFT JOIN b ON r.business_id = b.business_id
