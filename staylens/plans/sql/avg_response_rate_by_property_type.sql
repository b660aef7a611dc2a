SELECT property_type, avg(host_response_rate) AS avg_response_rate, count(*) AS n FROM listings
WHERE price > 1000 AND NOT isnan(price) AND host_response_rate >= 0 AND NOT isnan(host_response_rate)
GROUP BY property_type
