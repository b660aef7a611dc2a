WITH s AS (SELECT DISTINCT * FROM timing_samples WHERE milliseconds IS NOT NULL),
r AS (SELECT *,
             row_number() OVER (PARTITION BY session_id, query, phase, platform ORDER BY milliseconds) AS up,
             row_number() OVER (PARTITION BY session_id, query, phase, platform ORDER BY milliseconds DESC) AS down,
             count(*) OVER (PARTITION BY session_id, query, phase, platform) AS n
      FROM s)
SELECT session_id, query, phase, platform,
       avg(milliseconds) FILTER (WHERE n <= 2 OR (up > 1 AND down > 1)) AS trimmed_ms,
       count(*) AS n_samples
FROM r GROUP BY session_id, query, phase, platform
