-- Slugs listed more than once within one list, with their sorted ranks.
SELECT catalog_id, slug, list_sort(list(rank)) AS ranks, count(*) AS n_rows
FROM standards WHERE slug IS NOT NULL
GROUP BY catalog_id, slug HAVING count(*) > 1
