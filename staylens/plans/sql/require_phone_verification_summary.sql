WITH m AS (
  SELECT coalesce(city = 'Portland' AND bedrooms > 2 AND bathrooms > 2 AND NOT isnan(bathrooms), false) AS hit,
         coalesce(require_guest_phone_verification, false) AS before
  FROM listings)
SELECT count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit AND NOT before) AS changed,
       count(*) FILTER (WHERE hit OR before) AS true_after
FROM m
