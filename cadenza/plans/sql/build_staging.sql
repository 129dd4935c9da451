-- The staged recordings written by the staging build (same rows as stage_recordings).
SELECT standard_slug, track_id, track_name, artist_name, artist_id, album_name, album_release_date,
         CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END AS release_date,
         CASE WHEN (CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END) IS NOT NULL THEN CASE WHEN length(album_release_date) = 4 THEN 'year' WHEN length(album_release_date) = 7 THEN 'month' ELSE 'day' END END AS date_precision,
         duration_ms, ingested_at
  FROM (SELECT nullif(regexp_replace(standard_slug, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS standard_slug, nullif(regexp_replace(spotify_track_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS track_id,
         nullif(regexp_replace(track_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS track_name, nullif(regexp_replace(artist_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS artist_name,
         nullif(regexp_replace(artist_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS artist_id, nullif(regexp_replace(album_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS album_name,
         nullif(regexp_replace(album_release_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS album_release_date, duration_ms, ingested_at
  FROM recordings)
