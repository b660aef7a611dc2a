WITH winner AS (
  SELECT reviewer_id, min(reviewer_name) AS headline_name FROM reviews WHERE reviewer_id IS NOT NULL
  GROUP BY reviewer_id ORDER BY count(*) DESC, reviewer_id LIMIT 1),
stays AS (
  SELECT r.reviewer_id, w.headline_name, r.reviewer_name, r.date, r.listing_id, r.id AS review_id,
         l.neighbourhood_cleansed || ', ' || l.smart_location AS location
  FROM reviews r JOIN winner w ON r.reviewer_id = w.reviewer_id JOIN listings l ON l.id = r.listing_id)
SELECT row_number() OVER (ORDER BY date NULLS FIRST, listing_id NULLS FIRST, review_id NULLS FIRST,
                          reviewer_name NULLS FIRST, location NULLS FIRST) AS seq,
       reviewer_id, headline_name, reviewer_name, date, location
FROM stays
