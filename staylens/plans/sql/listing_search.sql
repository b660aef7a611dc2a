WITH newest AS (
  SELECT DISTINCT id, name, description FROM listings l WHERE last_scraped = (SELECT max(last_scraped) FROM listings m WHERE m.id = l.id)),
texts AS (
  SELECT id, list_transform(regexp_extract_all(concat_ws(chr(10), name, description), '\p{L}+'), lambda w: lower(w)) AS words FROM newest),
phrases AS (
  SELECT phrase, unnest(list_distinct(list_transform(regexp_extract_all(phrase, '\p{L}+'), lambda w: lower(w)))) AS word
  FROM (VALUES ('quiet garden'), ('Great for families!'), ('walkable to cafes'), ('très agréable')) AS p(phrase)),
totals AS (SELECT count(*) AS n_listings, avg(len(words)) AS average FROM texts WHERE len(words) > 0),
hits AS (
  SELECT phrase, word, id, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS times
  FROM phrases JOIN texts ON list_contains(words, word)),
rare AS (SELECT word, count(DISTINCT id) AS n FROM hits GROUP BY word),
scores AS (
  SELECT phrase, id, round(sum(ln(1 + (n_listings - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / average)), 6) AS score
  FROM hits JOIN rare USING (word), totals GROUP BY phrase, id)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM scores QUALIFY rank <= 10
