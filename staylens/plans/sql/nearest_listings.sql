WITH places AS (
  SELECT DISTINCT id, radians(latitude) AS lat, radians(longitude) AS lon FROM listings l
  WHERE last_scraped = (SELECT max(last_scraped) FROM listings m WHERE m.id = l.id)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.id, b.id AS neighbour_id, CAST(round(2 * 6371000 * asin(least(1, sqrt(
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id) AS INTEGER) AS rank, neighbour_id, distance_m
FROM pairs QUALIFY rank <= 5
