-- Artist pairs (5+ standards each) with repertoire Jaccard index of at least 0.5, computed exactly.
-- Shared steps: staging, dimension, title keys, verdicts, reissue chains, fact.
WITH staged_standards AS (SELECT nullif(regexp_replace(catalog_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS catalog_id, rank AS canon_rank, nullif(regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
         nullif(regexp_replace(slug, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS slug, nullif(regexp_replace(composer, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS composer, nullif(regexp_replace(lyricist, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS lyricist,
         year AS composed_year, nullif(regexp_replace(original_source, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS original_source,
         nullif(regexp_replace(detail_url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS detail_url, scraped_at
  FROM standards),
dim_standards AS (SELECT slug, title, composer, lyricist, composed_year, original_source, canon_rank, catalog_id, n_lists
  FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY canon_rank, catalog_id) AS rn,
               count(DISTINCT catalog_id) OVER (PARTITION BY slug) AS n_lists
        FROM staged_standards WHERE slug IS NOT NULL)
  WHERE rn = 1),
staged_recordings AS (SELECT standard_slug, track_id, track_name, artist_name, artist_id, album_name, album_release_date,
         CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END AS release_date, CASE WHEN (CASE WHEN left(album_release_date, 4) <> '0000' THEN CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN TRY_CAST(album_release_date || '-01-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(album_release_date || '-01' AS DATE) WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(album_release_date AS DATE) END END) IS NOT NULL THEN CASE WHEN length(album_release_date) = 4 THEN 'year' WHEN length(album_release_date) = 7 THEN 'month' ELSE 'day' END END AS date_precision,
         duration_ms, ingested_at
  FROM (SELECT nullif(regexp_replace(standard_slug, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS standard_slug, nullif(regexp_replace(spotify_track_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS track_id,
               nullif(regexp_replace(track_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS track_name, nullif(regexp_replace(artist_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS artist_name,
               nullif(regexp_replace(artist_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS artist_id, nullif(regexp_replace(album_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS album_name,
               nullif(regexp_replace(album_release_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS album_release_date, duration_ms, ingested_at
        FROM recordings)),
names AS (SELECT DISTINCT name FROM (SELECT track_name AS name FROM staged_recordings UNION ALL SELECT title FROM dim_standards UNION ALL SELECT title FROM standards UNION ALL SELECT called_title FROM session_calls) WHERE name IS NOT NULL),
k0 AS (SELECT name, regexp_replace(lower(name), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS s0, '' AS d0 FROM names),
k1 AS (SELECT name, CASE WHEN (regexp_matches(s0, ' - ') AND regexp_matches(regexp_extract(s0, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_extract(s0, '^(.*) - .*$', 1), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s0, '\([^()]*\)$') AND regexp_matches(regexp_extract(s0, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s0, '\([^()]*\)$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s0, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s0, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s0, '\[[^\[\]]*\]$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') ELSE s0 END AS s1, d0 || ' | ' || (CASE WHEN (regexp_matches(s0, ' - ') AND regexp_matches(regexp_extract(s0, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s0, '^.* - (.*)$', 1) WHEN (regexp_matches(s0, '\([^()]*\)$') AND regexp_matches(regexp_extract(s0, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s0, '\(([^()]*)\)$', 1) WHEN (regexp_matches(s0, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s0, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s0, '\[([^\[\]]*)\]$', 1) ELSE '' END) AS d1 FROM k0),
k2 AS (SELECT name, CASE WHEN (regexp_matches(s1, ' - ') AND regexp_matches(regexp_extract(s1, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_extract(s1, '^(.*) - .*$', 1), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s1, '\([^()]*\)$') AND regexp_matches(regexp_extract(s1, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s1, '\([^()]*\)$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s1, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s1, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s1, '\[[^\[\]]*\]$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') ELSE s1 END AS s2, d1 || ' | ' || (CASE WHEN (regexp_matches(s1, ' - ') AND regexp_matches(regexp_extract(s1, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s1, '^.* - (.*)$', 1) WHEN (regexp_matches(s1, '\([^()]*\)$') AND regexp_matches(regexp_extract(s1, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s1, '\(([^()]*)\)$', 1) WHEN (regexp_matches(s1, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s1, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s1, '\[([^\[\]]*)\]$', 1) ELSE '' END) AS d2 FROM k1),
k3 AS (SELECT name, CASE WHEN (regexp_matches(s2, ' - ') AND regexp_matches(regexp_extract(s2, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_extract(s2, '^(.*) - .*$', 1), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s2, '\([^()]*\)$') AND regexp_matches(regexp_extract(s2, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s2, '\([^()]*\)$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s2, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s2, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s2, '\[[^\[\]]*\]$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') ELSE s2 END AS s3, d2 || ' | ' || (CASE WHEN (regexp_matches(s2, ' - ') AND regexp_matches(regexp_extract(s2, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s2, '^.* - (.*)$', 1) WHEN (regexp_matches(s2, '\([^()]*\)$') AND regexp_matches(regexp_extract(s2, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s2, '\(([^()]*)\)$', 1) WHEN (regexp_matches(s2, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s2, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s2, '\[([^\[\]]*)\]$', 1) ELSE '' END) AS d3 FROM k2),
k4 AS (SELECT name, CASE WHEN (regexp_matches(s3, ' - ') AND regexp_matches(regexp_extract(s3, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_extract(s3, '^(.*) - .*$', 1), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s3, '\([^()]*\)$') AND regexp_matches(regexp_extract(s3, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s3, '\([^()]*\)$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') WHEN (regexp_matches(s3, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s3, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_replace(regexp_replace(s3, '\[[^\[\]]*\]$', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') ELSE s3 END AS s4, d3 || ' | ' || (CASE WHEN (regexp_matches(s3, ' - ') AND regexp_matches(regexp_extract(s3, '^.* - (.*)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s3, '^.* - (.*)$', 1) WHEN (regexp_matches(s3, '\([^()]*\)$') AND regexp_matches(regexp_extract(s3, '\(([^()]*)\)$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s3, '\(([^()]*)\)$', 1) WHEN (regexp_matches(s3, '\[[^\[\]]*\]$') AND regexp_matches(regexp_extract(s3, '\[([^\[\]]*)\]$', 1), '\b(live|remaster|remastered|mono|stereo|take|version)\b')) THEN regexp_extract(s3, '\[([^\[\]]*)\]$', 1) ELSE '' END) AS d4 FROM k3),
keys AS (SELECT name, nullif(regexp_replace(replace(strip_accents(s4), '&', 'and'), '[^a-z0-9]', '', 'g'), '') AS title_key, regexp_matches(d4, '\blive\b') AS is_live, regexp_matches(d4, '\bremaster(ed)?\b') AS is_remaster FROM k4),
judged AS (
  SELECT r.*, d.composed_year, d.slug IS NOT NULL AS known, tk.title_key, sk.title_key AS standard_title_key,
         coalesce(tk.is_live, false) AS is_live, coalesce(tk.is_remaster, false) AS is_remaster
  FROM staged_recordings r
  LEFT JOIN dim_standards d ON d.slug = r.standard_slug
  LEFT JOIN keys tk ON tk.name = r.track_name
  LEFT JOIN keys sk ON sk.name = d.title),
early AS (
  SELECT *, CASE WHEN track_id IS NULL OR artist_id IS NULL OR standard_slug IS NULL OR NOT known THEN 'missing_key'
                 WHEN title_key IS NULL OR standard_title_key IS NULL OR title_key <> standard_title_key THEN 'title_mismatch'
                 WHEN year(release_date) < composed_year THEN 'predates' END AS early_verdict
  FROM judged),
strong AS (SELECT artist_id FROM early WHERE early_verdict IS NULL GROUP BY artist_id HAVING count(DISTINCT standard_slug) >= 2),
verdicts AS (
  SELECT e.*, coalesce(e.early_verdict, CASE WHEN s.artist_id IS NULL THEN 'weak_artist' ELSE 'accepted' END) AS verdict
  FROM early e LEFT JOIN strong s ON s.artist_id = e.artist_id),
once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY standard_slug, track_id
                                 ORDER BY ingested_at NULLS FIRST, album_name NULLS FIRST, track_name NULLS FIRST,
                                          artist_id NULLS FIRST, is_live, is_remaster, duration_ms NULLS FIRST,
                                          release_date NULLS FIRST, date_precision NULLS FIRST) AS first_seen
    FROM verdicts WHERE verdict = 'accepted')
  WHERE first_seen = 1),
chained AS (
  SELECT *, sum(starts) OVER (PARTITION BY standard_slug, artist_id, is_live ORDER BY duration_ms NULLS FIRST, track_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS recording
  FROM (SELECT *, CASE WHEN duration_ms IS NULL
                         OR lag(duration_ms) OVER (PARTITION BY standard_slug, artist_id, is_live ORDER BY duration_ms NULLS FIRST, track_id) IS NULL
                         OR duration_ms - lag(duration_ms) OVER (PARTITION BY standard_slug, artist_id, is_live ORDER BY duration_ms NULLS FIRST, track_id) > 2000
                       THEN 1 ELSE 0 END AS starts
        FROM once)),
deduped AS (
  SELECT standard_slug, track_id, artist_id, is_live, duration_ms, release_date, date_precision, CAST(n_versions AS INTEGER) AS n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY standard_slug, artist_id, is_live, recording
                                     ORDER BY release_date NULLS LAST, is_remaster,
                                              coalesce(regexp_matches(lower(album_name), 'best of|greatest hits|collection'), false),
                                              track_id) AS pick,
               count(DISTINCT track_id) OVER (PARTITION BY standard_slug, artist_id, is_live, recording) AS n_versions
        FROM chained)
  WHERE pick = 1),
fct AS (
  SELECT md5(standard_slug || ':' || track_id) AS recording_key, standard_slug, track_id, artist_id,
         CAST(year(release_date) * 10000 + month(release_date) * 100 + day(release_date) AS INTEGER) AS date_key,
         date_precision, duration_ms, n_versions, release_date
  FROM deduped),
dim_dates AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(year(d) // 10 * 10 AS INTEGER) AS decade, CASE WHEN year(d) IS NULL THEN NULL WHEN year(d) < 1930 THEN 'early' WHEN year(d) < 1945 THEN 'swing' WHEN year(d) < 1960 THEN 'bop' WHEN year(d) < 1970 THEN 'post-bop' WHEN year(d) < 1990 THEN 'fusion' ELSE 'contemporary' END AS era
  FROM (SELECT DISTINCT release_date AS d FROM deduped WHERE release_date IS NOT NULL)),
dim_artists AS (
  SELECT a.artist_id, n.artist_name, a.first_release_year, CASE WHEN a.first_release_year IS NULL THEN NULL WHEN a.first_release_year < 1930 THEN 'early' WHEN a.first_release_year < 1945 THEN 'swing' WHEN a.first_release_year < 1960 THEN 'bop' WHEN a.first_release_year < 1970 THEN 'post-bop' WHEN a.first_release_year < 1990 THEN 'fusion' ELSE 'contemporary' END AS era, i.primary_instrument
  FROM (SELECT artist_id, CAST(min(year(release_date)) AS INTEGER) AS first_release_year FROM deduped GROUP BY artist_id) a
  LEFT JOIN (SELECT artist_id, artist_name FROM (
               SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) AS rn
               FROM staged_recordings WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_id, artist_name)
             WHERE rn = 1) n ON n.artist_id = a.artist_id
  LEFT JOIN (SELECT artist_id, instrument AS primary_instrument FROM (
               SELECT artist_id, instrument, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, instrument) AS rn
               FROM (SELECT artist_id, lower(nullif(regexp_replace(primary_instrument, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) AS instrument FROM artist_attributes)
               WHERE instrument IS NOT NULL GROUP BY artist_id, instrument)
             WHERE rn = 1) i ON i.artist_id = a.artist_id),
dated AS (SELECT *, CAST(year(release_date) AS INTEGER) AS year FROM fct WHERE release_date IS NOT NULL),
calls AS (SELECT slug, count(DISTINCT call_id) AS n_calls FROM session_calls WHERE slug IS NOT NULL GROUP BY slug),
composers AS (
  SELECT DISTINCT slug, canon_rank, composed_year,
         regexp_replace(replace(piece, chr(1), ', '), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS composer
  FROM (SELECT slug, canon_rank, composed_year,
               unnest(string_split(regexp_replace(composer, ', (Jr\.|Sr\.)(, |$)', chr(1) || '\1\2', 'g'), ', ')) AS piece
        FROM dim_standards WHERE composer IS NOT NULL)
  WHERE regexp_replace(replace(piece, chr(1), ', '), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '')
, rep AS (SELECT DISTINCT artist_id, standard_slug FROM fct),
eligible AS (SELECT artist_id, count(*) AS n FROM rep GROUP BY artist_id HAVING count(*) >= 5),
pairs AS (SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared
          FROM rep a JOIN rep b ON a.standard_slug = b.standard_slug AND a.artist_id < b.artist_id
          WHERE a.artist_id IN (SELECT artist_id FROM eligible) AND b.artist_id IN (SELECT artist_id FROM eligible)
          GROUP BY 1, 2)
SELECT artist_a, artist_b, CAST(shared AS DOUBLE) / (ea.n + eb.n - shared) AS est_jaccard
FROM pairs JOIN eligible ea ON ea.artist_id = artist_a JOIN eligible eb ON eb.artist_id = artist_b
WHERE CAST(shared AS DOUBLE) / (ea.n + eb.n - shared) >= 0.5
