SELECT count(*) AS n FROM listings
WHERE bedrooms > 2
  AND regexp_full_match(trim(zipcode), '[+-]?[0-9]+')
  AND TRY_CAST(trim(zipcode) AS DECIMAL(38, 0)) BETWEEN 97201 AND 97210
