-- NULL count of every column of the raw standards and recordings tables.
SELECT 'standards' AS table_name, c.column_name, c.n_nulls, t.n AS n_rows
FROM (SELECT count(*) AS n FROM standards) t,
     (SELECT unnest(['rank', 'title', 'slug', 'composer', 'lyricist', 'year', 'original_source',
                     'detail_url', 'scraped_at', 'catalog_id']) AS column_name,
             unnest([count(*) - count(rank), count(*) - count(title), count(*) - count(slug),
                     count(*) - count(composer), count(*) - count(lyricist), count(*) - count(year),
                     count(*) - count(original_source), count(*) - count(detail_url),
                     count(*) - count(scraped_at), count(*) - count(catalog_id)]) AS n_nulls
      FROM standards) c
UNION ALL
SELECT 'recordings', c.column_name, c.n_nulls, t.n
FROM (SELECT count(*) AS n FROM recordings) t,
     (SELECT unnest(['standard_slug', 'spotify_track_id', 'track_name', 'artist_name', 'artist_id',
                     'album_name', 'album_release_date', 'duration_ms', 'ingested_at']) AS column_name,
             unnest([count(*) - count(standard_slug), count(*) - count(spotify_track_id),
                     count(*) - count(track_name), count(*) - count(artist_name), count(*) - count(artist_id),
                     count(*) - count(album_name), count(*) - count(album_release_date),
                     count(*) - count(duration_ms), count(*) - count(ingested_at)]) AS n_nulls
      FROM recordings) c
