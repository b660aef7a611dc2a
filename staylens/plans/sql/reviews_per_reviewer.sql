SELECT reviewer_id, count(*) AS n_reviews, min(reviewer_name) AS reviewer_name
FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
