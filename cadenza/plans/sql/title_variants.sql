-- Slugs spelled with more than one distinct title.
SELECT slug, list_sort(list(DISTINCT title)) AS titles, CAST(count(DISTINCT title) AS INTEGER) AS n_titles,
       count(DISTINCT catalog_id) AS n_lists
FROM standards WHERE slug IS NOT NULL
GROUP BY slug HAVING count(DISTINCT title) > 1
