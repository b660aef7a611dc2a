SELECT r.listing_id, count(*) AS n_reviews, min(r.date) AS first_date,
       r.listing_id IN (SELECT id FROM listings) AS in_listings
FROM reviews r GROUP BY r.listing_id
