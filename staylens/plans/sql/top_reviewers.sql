SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer_id) AS INTEGER) AS rank, reviewer_id, n_reviews, reviewer_name
FROM (SELECT reviewer_id, count(*) AS n_reviews, min(reviewer_name) AS reviewer_name
      FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
ORDER BY rank LIMIT 10
