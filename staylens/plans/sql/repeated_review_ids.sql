SELECT id AS review_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM reviews GROUP BY id HAVING count(*) > 1
