-- Key values seen in more than one row of the raw tables.
SELECT 'standards.catalog_id,rank' AS check_name, catalog_id || '|' || CAST(rank AS VARCHAR) AS key_value, count(*) AS n_rows
FROM standards WHERE catalog_id IS NOT NULL AND rank IS NOT NULL
GROUP BY catalog_id, rank HAVING count(*) > 1
UNION ALL
SELECT 'standards.catalog_id,slug', catalog_id || '|' || slug, count(*)
FROM standards WHERE catalog_id IS NOT NULL AND slug IS NOT NULL
GROUP BY catalog_id, slug HAVING count(*) > 1
UNION ALL
SELECT 'recordings.standard_slug,spotify_track_id', standard_slug || '|' || spotify_track_id, count(*)
FROM recordings WHERE standard_slug IS NOT NULL AND spotify_track_id IS NOT NULL
GROUP BY standard_slug, spotify_track_id HAVING count(*) > 1
