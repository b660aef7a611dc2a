WITH versions AS (
  SELECT id, last_scraped, any_value(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price, any_value(number_of_reviews) AS number_of_reviews
  FROM listings GROUP BY id, last_scraped)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, last_scraped AS valid_from, lead(last_scraped) OVER w AS valid_until, price,
  lag(price) OVER w AS previous_price,
  CASE WHEN lag(price) OVER w <> 0 THEN 100 * (price - lag(price) OVER w) / lag(price) OVER w END AS price_change_pct,
  number_of_reviews, number_of_reviews - lag(number_of_reviews) OVER w AS reviews_gained
FROM versions WINDOW w AS (PARTITION BY id ORDER BY last_scraped)
