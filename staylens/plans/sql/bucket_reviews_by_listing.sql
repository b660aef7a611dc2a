SELECT * FROM reviews
