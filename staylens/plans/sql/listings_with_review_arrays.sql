WITH arr AS (
  SELECT listing_id,
         list({'id': id, 'date': date, 'reviewer_id': reviewer_id, 'reviewer_name': reviewer_name, 'comments': comments}
              ORDER BY id NULLS FIRST, date NULLS FIRST, reviewer_id NULLS FIRST, reviewer_name NULLS FIRST, comments NULLS FIRST) AS reviews
  FROM reviews GROUP BY listing_id)
SELECT l.id, l.last_scraped, l.host_name, l.city, coalesce(a.reviews, []) AS reviews
FROM listings l LEFT JOIN arr a ON a.listing_id = l.id
