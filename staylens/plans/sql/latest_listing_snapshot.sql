SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST) AS k FROM listings)
WHERE k = 1
