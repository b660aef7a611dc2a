SELECT city, count(*) AS n_rows, count(*) FILTER (WHERE bedrooms > 2) AS n FROM listings GROUP BY city
