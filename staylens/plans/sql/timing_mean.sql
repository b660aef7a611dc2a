WITH s AS (SELECT DISTINCT * FROM timing_samples WHERE milliseconds IS NOT NULL)
SELECT query, phase, platform, avg(milliseconds) AS mean_ms, count(*) AS n_samples FROM s GROUP BY query, phase, platform
