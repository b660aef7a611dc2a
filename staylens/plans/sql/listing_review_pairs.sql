SELECT l.id, l.last_scraped, l.city, l.neighbourhood_cleansed,
       r.id AS review_id, r.date, r.reviewer_id, r.reviewer_name
FROM listings l JOIN reviews r ON r.listing_id = l.id
