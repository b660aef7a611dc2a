SELECT * FROM (
  SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY number_of_reviews DESC, id NULLS FIRST,
                                       property_type NULLS FIRST, state NULLS FIRST) AS INTEGER) AS rank,
         id, number_of_reviews, property_type, state
  FROM listings WHERE number_of_reviews >= 0 AND city IS NOT NULL)
WHERE rank <= 5
