-- The typed users table, as the users loader converts raw records.
WITH u AS (
  SELECT *, list_sort(list_distinct(list_filter(
              list_transform(regexp_extract_all(coalesce(elite, ''), '(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)),
              lambda x: x IS NOT NULL))) AS years
  FROM users)
SELECT user_id, name, TRY_CAST(review_count AS INTEGER) AS review_count, member_since, friends,
       TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
       TRY_CAST(cool AS INTEGER) AS cool, TRY_CAST(fans AS INTEGER) AS fans,
       list_max(years) AS year,
       TRY_CAST(CAST(average_stars AS VARCHAR) AS DECIMAL(13,2)) AS average_stars,
       TRY_CAST(compliment_hot AS INTEGER) AS compliment_hot,
       TRY_CAST(compliment_more AS INTEGER) AS compliment_more,
       TRY_CAST(compliment_profile AS INTEGER) AS compliment_profile,
       TRY_CAST(compliment_cute AS INTEGER) AS compliment_cute,
       TRY_CAST(compliment_list AS INTEGER) AS compliment_list,
       TRY_CAST(compliment_note AS INTEGER) AS compliment_note,
       TRY_CAST(compliment_plain AS INTEGER) AS compliment_plain,
       TRY_CAST(compliment_cool AS INTEGER) AS compliment_cool,
       TRY_CAST(compliment_funny AS INTEGER) AS compliment_funny,
       TRY_CAST(compliment_writer AS INTEGER) AS compliment_writer,
       TRY_CAST(compliment_photos AS INTEGER) AS compliment_photos,
       years AS elite
FROM u
