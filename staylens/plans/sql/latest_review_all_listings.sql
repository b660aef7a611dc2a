SELECT listing_id, review_id, date, reviewer_id, reviewer_name, n_reviews FROM (
  SELECT listing_id, id AS review_id, date, reviewer_id, reviewer_name,
         count(*) OVER (PARTITION BY listing_id) AS n_reviews,
         row_number() OVER (PARTITION BY listing_id ORDER BY date DESC NULLS LAST, id DESC NULLS LAST,
                            reviewer_id DESC NULLS LAST) AS k
  FROM reviews)
WHERE k = 1
