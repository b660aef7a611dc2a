WITH newest AS (
  SELECT DISTINCT id, last_scraped, number_of_reviews AS expected FROM listings l
  WHERE last_scraped = (SELECT max(last_scraped) FROM listings m WHERE m.id = l.id)),
counted AS (
  SELECT n.id, n.last_scraped, n.expected,
    (SELECT count(DISTINCT r.id) FROM reviews r WHERE r.listing_id = n.id AND (r.date IS NULL OR r.date <= n.last_scraped)) AS loaded
  FROM newest n)
SELECT *, expected - loaded AS missing,
  CASE WHEN expected IS NULL THEN 'unknown' WHEN expected > loaded THEN 'short' WHEN expected < loaded THEN 'over' ELSE 'complete' END AS status
FROM counted
