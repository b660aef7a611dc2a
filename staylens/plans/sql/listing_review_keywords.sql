WITH used AS (SELECT DISTINCT id, listing_id, comments FROM reviews WHERE comments IS NOT NULL),
said AS (
  SELECT listing_id, unnest(list_distinct(list_transform(regexp_extract_all(comments, '\p{L}+'), lambda w: lower(w)))) AS word FROM used),
counts AS (SELECT listing_id, word, count(*) AS n_reviews FROM said GROUP BY ALL),
scored AS (
  SELECT listing_id, word, n_reviews, CAST(sum(n_reviews) OVER (PARTITION BY word) AS BIGINT) AS n_all,
    (SELECT count(*) FROM used) AS total, size
  FROM counts JOIN (SELECT listing_id, count(*) AS size FROM used GROUP BY listing_id) USING (listing_id)),
rounded AS (SELECT *, round(n_reviews * ln((n_reviews / size) / (n_all / total)), 6) AS score FROM scored)
SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n_reviews, n_all, score
FROM rounded WHERE score > 0 QUALIFY rank <= 5
