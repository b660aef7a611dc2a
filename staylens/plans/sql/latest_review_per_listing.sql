SELECT id, host_name, review_id, date, reviewer_id, reviewer_name, comments FROM (
  SELECT l.id, l.host_name, r.id AS review_id, r.date, r.reviewer_id, r.reviewer_name, r.comments,
         row_number() OVER (PARTITION BY l.id ORDER BY r.date DESC NULLS LAST, r.id DESC NULLS LAST,
                            r.reviewer_id DESC NULLS LAST, l.host_name DESC NULLS LAST) AS k
  FROM listings l JOIN reviews r ON r.listing_id = l.id
  WHERE l.city = 'Portland' AND l.property_type = 'House' AND l.bedrooms > 3)
WHERE k = 1
