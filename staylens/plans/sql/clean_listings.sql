WITH newest AS (
  SELECT DISTINCT ON (id) * FROM listings ORDER BY id, last_scraped DESC),
trimmed AS (
  SELECT * REPLACE (nullif(regexp_replace(city, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS city, nullif(regexp_replace(state, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS state, nullif(regexp_replace(neighbourhood_cleansed, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS neighbourhood_cleansed, nullif(regexp_replace(property_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS property_type, nullif(regexp_replace(room_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS room_type, nullif(regexp_replace(cancellation_policy, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'), '') AS cancellation_policy) FROM newest),
city_spelling AS (SELECT lower(city) AS k, arg_min(city, (-n, city)) AS v FROM (SELECT city, count(*) AS n FROM trimmed GROUP BY city) GROUP BY k),
state_spelling AS (SELECT lower(state) AS k, arg_min(state, (-n, state)) AS v FROM (SELECT state, count(*) AS n FROM trimmed GROUP BY state) GROUP BY k),
neighbourhood_cleansed_spelling AS (SELECT lower(neighbourhood_cleansed) AS k, arg_min(neighbourhood_cleansed, (-n, neighbourhood_cleansed)) AS v FROM (SELECT neighbourhood_cleansed, count(*) AS n FROM trimmed GROUP BY neighbourhood_cleansed) GROUP BY k),
property_type_spelling AS (SELECT lower(property_type) AS k, arg_min(property_type, (-n, property_type)) AS v FROM (SELECT property_type, count(*) AS n FROM trimmed GROUP BY property_type) GROUP BY k),
room_type_spelling AS (SELECT lower(room_type) AS k, arg_min(room_type, (-n, room_type)) AS v FROM (SELECT room_type, count(*) AS n FROM trimmed GROUP BY room_type) GROUP BY k),
cancellation_policy_spelling AS (SELECT lower(cancellation_policy) AS k, arg_min(cancellation_policy, (-n, cancellation_policy)) AS v FROM (SELECT cancellation_policy, count(*) AS n FROM trimmed GROUP BY cancellation_policy) GROUP BY k)
SELECT id, last_scraped, host_id, city_spelling.v AS city, state_spelling.v AS state, neighbourhood_cleansed_spelling.v AS neighbourhood_cleansed, property_type_spelling.v AS property_type, room_type_spelling.v AS room_type, cancellation_policy_spelling.v AS cancellation_policy,
  nullif(regexp_extract(' ' || zipcode || ' ', '[^0-9]([0-9]{5})[^0-9]', 1), '') AS zipcode, bedrooms,
  CASE WHEN price >= 0 AND NOT isnan(price) THEN price END AS price, CASE WHEN minimum_nights_avg_ntm >= 0 AND NOT isnan(minimum_nights_avg_ntm) THEN minimum_nights_avg_ntm END AS minimum_nights_avg_ntm, CASE WHEN host_response_rate >= 0 AND NOT isnan(host_response_rate) THEN host_response_rate END AS host_response_rate
FROM trimmed
LEFT JOIN city_spelling ON city_spelling.k = lower(trimmed.city)
LEFT JOIN state_spelling ON state_spelling.k = lower(trimmed.state)
LEFT JOIN neighbourhood_cleansed_spelling ON neighbourhood_cleansed_spelling.k = lower(trimmed.neighbourhood_cleansed)
LEFT JOIN property_type_spelling ON property_type_spelling.k = lower(trimmed.property_type)
LEFT JOIN room_type_spelling ON room_type_spelling.k = lower(trimmed.room_type)
LEFT JOIN cancellation_policy_spelling ON cancellation_policy_spelling.k = lower(trimmed.cancellation_policy)
