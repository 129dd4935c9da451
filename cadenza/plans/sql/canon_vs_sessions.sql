-- Canon rank against rank by session calls, tunes on either side kept.
WITH staged_standards AS (SELECT nullif(regexp_replace(catalog_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS catalog_id, rank AS canon_rank, nullif(regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
         nullif(regexp_replace(slug, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS slug, nullif(regexp_replace(composer, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS composer, nullif(regexp_replace(lyricist, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS lyricist,
         year AS composed_year, nullif(regexp_replace(original_source, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS original_source,
         nullif(regexp_replace(detail_url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS detail_url, scraped_at
  FROM standards),
dim AS (SELECT slug, title, composer, lyricist, composed_year, original_source, canon_rank, catalog_id, n_lists
  FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY canon_rank, catalog_id) AS rn,
               count(DISTINCT catalog_id) OVER (PARTITION BY slug) AS n_lists
        FROM staged_standards WHERE slug IS NOT NULL)
  WHERE rn = 1),
calls AS (SELECT slug, n_calls, CAST(rank() OVER (ORDER BY n_calls DESC) AS INTEGER) AS call_rank FROM (SELECT slug, count(DISTINCT call_id) AS n_calls FROM session_calls WHERE slug IS NOT NULL GROUP BY slug))
SELECT coalesce(d.slug, c.slug) AS slug, d.canon_rank, c.n_calls, c.call_rank,
       CAST(d.canon_rank - c.call_rank AS INTEGER) AS rank_diff
FROM dim d FULL JOIN calls c ON c.slug = d.slug
