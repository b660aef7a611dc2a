SELECT CAST(row_number() OVER (ORDER BY number_of_reviews DESC, id NULLS FIRST, property_type NULLS FIRST,
                               city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS rank,
       id, number_of_reviews, property_type, city, state
FROM listings WHERE number_of_reviews >= 0
ORDER BY rank LIMIT 5
