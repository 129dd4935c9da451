-- Pairs labelled more than once, with label counts and agreement.
SELECT standard_slug, spotify_track_id, count(*) AS n_labels,
       count(*) FILTER (WHERE is_match) AS n_true, count(*) FILTER (WHERE NOT is_match) AS n_false,
       count(*) FILTER (WHERE is_match IS NULL) AS n_unsure,
       (count(*) FILTER (WHERE is_match) = 0 OR count(*) FILTER (WHERE NOT is_match) = 0) AS agree
FROM match_labels
GROUP BY standard_slug, spotify_track_id HAVING count(*) > 1
