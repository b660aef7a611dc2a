SELECT 'listings' AS table_name, source_file, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM listings GROUP BY source_file
UNION ALL
SELECT 'reviews', source_file, count(*), count(DISTINCT id) FROM reviews GROUP BY source_file
