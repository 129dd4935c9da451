-- Date and precision of every distinct non-empty release date string.
SELECT album_release_date, CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END AS release_date, CASE WHEN (CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END) IS NOT NULL THEN CASE WHEN length(album_release_date) = 4 THEN 'year' WHEN length(album_release_date) = 7 THEN 'month' ELSE 'day' END END AS date_precision
FROM (SELECT DISTINCT nullif(regexp_replace(album_release_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS album_release_date FROM recordings)
WHERE album_release_date IS NOT NULL
