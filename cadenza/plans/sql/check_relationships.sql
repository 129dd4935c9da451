-- Child keys with no parent row, per relationship.
SELECT 'recordings.standard_slug->standards.slug' AS check_name, standard_slug AS key_value, count(*) AS n_rows
FROM recordings r
WHERE standard_slug IS NOT NULL AND NOT EXISTS (SELECT 1 FROM standards s WHERE s.slug = r.standard_slug)
GROUP BY standard_slug
UNION ALL
SELECT 'session_calls.slug->standards.slug', slug, count(*)
FROM session_calls c
WHERE slug IS NOT NULL AND NOT EXISTS (SELECT 1 FROM standards s WHERE s.slug = c.slug)
GROUP BY slug
UNION ALL
SELECT 'match_labels.standard_slug,spotify_track_id->recordings.standard_slug,spotify_track_id',
       standard_slug || '|' || spotify_track_id, count(*)
FROM match_labels m
WHERE standard_slug IS NOT NULL AND spotify_track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recordings r
                  WHERE r.standard_slug = m.standard_slug AND r.spotify_track_id = m.spotify_track_id)
GROUP BY standard_slug, spotify_track_id
