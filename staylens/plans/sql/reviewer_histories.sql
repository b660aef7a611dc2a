SELECT r.reviewer_id,
       row_number() OVER (PARTITION BY r.reviewer_id ORDER BY r.date NULLS FIRST, r.listing_id NULLS FIRST, r.id NULLS FIRST,
                          r.reviewer_name NULLS FIRST, (l.neighbourhood_cleansed || ', ' || l.smart_location) NULLS FIRST) AS seq,
       r.listing_id, r.id AS review_id, r.reviewer_name, r.date,
       l.neighbourhood_cleansed || ', ' || l.smart_location AS location
FROM reviews r JOIN listings l ON l.id = r.listing_id
WHERE r.reviewer_id IS NOT NULL
