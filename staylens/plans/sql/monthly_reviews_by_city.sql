WITH places AS (
  SELECT id AS listing_id, arg_max(coalesce(smart_location, chr(0)), last_scraped) AS city FROM listings GROUP BY id),
used AS (
  SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, reviewer_id
  FROM (SELECT DISTINCT id, listing_id, date, reviewer_id FROM reviews WHERE date IS NOT NULL) JOIN places USING (listing_id)
  WHERE city <> chr(0)),
calendar AS (
  SELECT city, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM used GROUP BY city),
counts AS (
  SELECT c.city, c.month, count(u.city) AS n_reviews, count(DISTINCT u.reviewer_id) AS n_reviewers
  FROM calendar c LEFT JOIN used u ON u.city = c.city AND u.month = c.month GROUP BY c.city, c.month)
SELECT a.city, a.month, a.n_reviews, a.n_reviewers,
  CAST((SELECT sum(b.n_reviews) FROM counts b
        WHERE b.city = a.city AND b.month <= a.month AND b.month > a.month - INTERVAL 12 MONTH) AS BIGINT) AS reviews_12m,
  (SELECT b.n_reviews FROM counts b WHERE b.city = a.city AND b.month = a.month - INTERVAL 12 MONTH) AS year_ago
FROM counts a
