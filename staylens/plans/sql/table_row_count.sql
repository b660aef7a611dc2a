SELECT 'listings' AS table_name, true AS present, count(*) AS n FROM listings
UNION ALL SELECT 'reviews', true, count(*) FROM reviews
UNION ALL SELECT 'import_files', true, count(*) FROM import_files
UNION ALL SELECT 'catalogue_pages', true, count(*) FROM catalogue_pages
UNION ALL SELECT 'timing_samples', true, count(*) FROM timing_samples
UNION ALL SELECT '', false, 0
UNION ALL SELECT 'invalidName', false, 0
