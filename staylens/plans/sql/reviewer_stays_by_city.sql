SELECT reviewer_id, count(DISTINCT smart_location) AS n_cities
FROM reviews LEFT JOIN listings ON listings.id = reviews.listing_id
WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
