WITH p(price_limit, min_nights) AS (VALUES (20.0::DOUBLE, 1.0::DOUBLE), (100.0, 7.0), (700.0, 31.0))
SELECT p.price_limit, p.min_nights,
       row_number() OVER (PARTITION BY p.price_limit, p.min_nights
                          ORDER BY l.price NULLS FIRST, l.id NULLS FIRST, l.neighbourhood_cleansed NULLS FIRST,
                                   l.smart_location NULLS FIRST, l.accommodates NULLS FIRST) AS seq,
       l.id, l.price, l.neighbourhood_cleansed, l.accommodates, l.smart_location, l.minimum_nights_avg_ntm
FROM listings l JOIN p ON l.minimum_nights_avg_ntm = p.min_nights AND l.price <= p.price_limit AND NOT isnan(l.price)
