WITH report AS (
WITH s AS (SELECT DISTINCT * FROM timing_samples WHERE milliseconds IS NOT NULL),
l AS (SELECT *, CASE WHEN phase = 'indexed' THEN query || ' Index' ELSE query END AS label FROM s),
r AS (SELECT *,
             row_number() OVER (PARTITION BY session_id, label, platform ORDER BY milliseconds) AS up,
             row_number() OVER (PARTITION BY session_id, label, platform ORDER BY milliseconds DESC) AS down,
             count(*) OVER (PARTITION BY session_id, label, platform) AS n
      FROM l)
SELECT session_id, label AS query,
       CASE WHEN label IN ('Query 6', 'Query 6 Index')
            THEN avg(milliseconds) FILTER (WHERE n <= 2 OR (up > 1 AND down > 1))
            ELSE avg(milliseconds) END AS benchmark_milliseconds,
       platform AS cloud_platform
FROM r GROUP BY session_id, label, platform
)
SELECT session_id, query,
       arg_min(cloud_platform, (benchmark_milliseconds, cloud_platform)) AS fastest_platform,
       min(benchmark_milliseconds) AS best_ms,
       count(DISTINCT cloud_platform) AS n_platforms
FROM report GROUP BY session_id, query
