SELECT city,
       count(*) FILTER (WHERE contains(cancellation_policy, 'strict')) AS n_strict,
       count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE contains(cancellation_policy, 'strict')) / count(*) AS pct_strict
FROM listings
WHERE property_type = 'House' AND regexp_matches(calendar_updated, '(?i)(today|yesterday|days)')
GROUP BY city
