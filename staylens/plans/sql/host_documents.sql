WITH newest AS (
  SELECT DISTINCT ON (id) id, last_scraped, host_id, host_name, host_since, CASE WHEN NOT isnan(host_response_rate) THEN host_response_rate END AS rate,
    name, property_type, CASE WHEN NOT isnan(price) THEN price END AS price, city, neighbourhood_cleansed,
    CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude, CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude
  FROM listings ORDER BY id, last_scraped DESC)
SELECT host_id, list(host_name ORDER BY last_scraped DESC, id DESC)[1] AS host_name, list(host_since ORDER BY last_scraped DESC, id DESC)[1] AS host_since,
  list(rate ORDER BY last_scraped DESC, id DESC)[1] AS host_response_rate, count(*) AS n_listings,
  list({'id': id, 'name': name, 'property_type': property_type, 'price': price,
        'location': {'city': city, 'neighbourhood_cleansed': neighbourhood_cleansed, 'latitude': latitude, 'longitude': longitude}} ORDER BY id) AS listings
FROM newest WHERE host_id IS NOT NULL GROUP BY host_id
