-- Consensus ranking: reciprocal ranks summed over lists, divided by the number of lists.
WITH staged_standards AS (SELECT nullif(regexp_replace(catalog_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS catalog_id, rank AS canon_rank, nullif(regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
         nullif(regexp_replace(slug, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS slug, nullif(regexp_replace(composer, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS composer, nullif(regexp_replace(lyricist, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS lyricist,
         year AS composed_year, nullif(regexp_replace(original_source, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS original_source,
         nullif(regexp_replace(detail_url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS detail_url, scraped_at
  FROM standards),
best AS (SELECT catalog_id, slug, min(canon_rank) AS r FROM staged_standards WHERE slug IS NOT NULL GROUP BY 1, 2),
lists AS (SELECT count(DISTINCT catalog_id) AS n FROM staged_standards),
per AS (SELECT slug, count(*) AS n_lists, CAST(min(r) AS INTEGER) AS best_rank, sum(1.0 / r) / any_value(lists.n) AS score
        FROM best, lists GROUP BY slug)
SELECT slug, n_lists, best_rank, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS consensus_rank FROM per
