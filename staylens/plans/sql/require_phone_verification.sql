SELECT * REPLACE (CASE WHEN city = 'Portland' AND bedrooms > 2 AND bathrooms > 2 AND NOT isnan(bathrooms) THEN true
                       ELSE require_guest_phone_verification END AS require_guest_phone_verification)
FROM listings
