WITH p AS (
  SELECT page_id, contains(html, '<div class="contentContainer">') AS has_container,
         CASE WHEN position('<div class="contentContainer">' IN html) > 0
              THEN substr(html, position('<div class="contentContainer">' IN html) + length('<div class="contentContainer">')) END AS content
  FROM catalogue_pages)
SELECT page_id, has_container,
       CASE WHEN content IS NULL THEN 0 ELSE len(string_split(content, '<h2>')) - 1 END::BIGINT AS n_sections,
       CASE WHEN content IS NULL THEN 0
            ELSE len(list_filter(string_split(content, '<h2>')[2:], lambda x: len(string_split(x, '<tr class="archived">')) > 1)) END::BIGINT AS n_with_links
FROM p
