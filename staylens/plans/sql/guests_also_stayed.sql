WITH stays AS (SELECT DISTINCT reviewer_id, listing_id FROM reviews WHERE reviewer_id IS NOT NULL AND listing_id IN (SELECT id FROM listings)),
shared AS (
  SELECT a.listing_id AS id, b.listing_id AS other_id, count(*) AS n_guests
  FROM stays a JOIN stays b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id GROUP BY ALL)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n_guests DESC, other_id) AS INTEGER) AS rank, other_id, n_guests
FROM shared QUALIFY rank <= 5
