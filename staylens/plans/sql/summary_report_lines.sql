WITH c AS (
  SELECT count(*) FILTER (WHERE bedrooms > 2 AND regexp_full_match(trim(zipcode), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(zipcode) AS DECIMAL(38, 0)) BETWEEN 97201 AND 97210) AS zip_n,
         count(*) FILTER (WHERE bedrooms > 2 AND city = 'Portland') AS city_n,
         count(*) FILTER (WHERE property_type = 'House' AND regexp_matches(calendar_updated, '(?i)(today|yesterday|days)')
                            AND contains(cancellation_policy, 'strict')) AS strict_n,
         count(*) FILTER (WHERE property_type = 'House' AND regexp_matches(calendar_updated, '(?i)(today|yesterday|days)')) AS base_n
  FROM listings)
SELECT 'Query 1' AS query, 1 AS line_no,
       'There are ' || zip_n || ' listings with over 2 bedrooms in zipcode range from 97201 - 972010.' AS line FROM c
UNION ALL
SELECT 'Query 1', 2, 'There are ' || city_n || ' listings with over 2 bedrooms in the city of Portland.' FROM c
UNION ALL
SELECT 'Query 3', 1, 'The percentage of listings with a strict cancellation policy is '
       || coalesce(CASE WHEN base_n > 0 THEN printf('%.7g', 100.0 * strict_n / base_n) END, 'NaN') || '%' FROM c
