WITH p AS (
  SELECT page_id,
         CASE WHEN position('<div class="contentContainer">' IN html) > 0
              THEN substr(html, position('<div class="contentContainer">' IN html) + length('<div class="contentContainer">')) END AS content
  FROM catalogue_pages),
s AS (
  SELECT page_id, i - 1 AS section_no, string_split(content, '<h2>')[i] AS section
  FROM p, LATERAL (SELECT unnest(generate_series(2, len(string_split(content, '<h2>')))) AS i)
  WHERE content IS NOT NULL),
r AS (
  SELECT page_id, section_no, split_part(section, '</h2>', 1) AS city, k.kind,
         string_split(section, '<tr class="archived">')[k.pos + 1] AS row_text,
         len(string_split(section, '<tr class="archived">')) AS n_parts, k.pos
  FROM s, (VALUES (1, 'listings'), (3, 'reviews')) k(pos, kind)),
u AS (
  SELECT page_id, CAST(section_no AS INTEGER) AS section_no, city, kind,
         CASE WHEN regexp_matches(row_text, 'href="') THEN regexp_extract(row_text, 'href="([^"]*)"', 1) END AS url
  FROM r WHERE n_parts > pos)
SELECT *, CASE WHEN contains(url, '.com') THEN './csv_files' || split_part(url, '.com', 2) END AS path FROM u
