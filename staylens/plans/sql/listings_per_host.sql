SELECT host_id, count(*) AS n_rows, count(DISTINCT id) AS n_listings, min(host_name) AS host_name
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id
