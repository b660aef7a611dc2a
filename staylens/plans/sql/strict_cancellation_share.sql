SELECT count(*) FILTER (WHERE contains(cancellation_policy, 'strict')) AS n_strict,
       count(*) AS n_total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE contains(cancellation_policy, 'strict')) / count(*) END AS pct_strict
FROM listings
WHERE property_type = 'House' AND regexp_matches(calendar_updated, '(?i)(today|yesterday|days)')
