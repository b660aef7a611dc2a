SELECT count(*) AS n FROM listings WHERE city = 'Portland' AND bedrooms > 2
