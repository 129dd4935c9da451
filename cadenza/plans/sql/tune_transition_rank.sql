-- PageRank (damping 0.85) of tunes in the graph of consecutive calls within sessions:
-- 300 rounds of y = 0.15/N + 0.85 * P'y (mass of tunes without successors dropped),
-- then normalised; with uniform teleport this is the PageRank that spreads that mass evenly.
WITH RECURSIVE calls AS (SELECT DISTINCT * FROM session_calls WHERE slug IS NOT NULL),
pairs AS (SELECT slug AS u, lead(slug) OVER (PARTITION BY session_id ORDER BY called_at, call_id) AS v FROM calls),
edges AS (SELECT u, v, CAST(count(*) AS DOUBLE) AS w FROM pairs WHERE v IS NOT NULL GROUP BY u, v),
nodes AS (SELECT u AS node FROM edges UNION SELECT v FROM edges),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM nodes),
outw AS (SELECT u, sum(w) AS ow FROM edges GROUP BY u),
p AS (SELECT e.u, e.v, e.w / o.ow AS p FROM edges e JOIN outw o USING (u)),
pr(it, node, score) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
  UNION ALL
  SELECT cur.it + 1, cur.node, 0.15 / (SELECT n FROM n) + 0.85 * coalesce(f.inflow, 0)
  FROM pr cur
  LEFT JOIN (SELECT p.v, sum(src.score * p.p) AS inflow FROM pr src JOIN p ON p.u = src.node GROUP BY p.v) f
    ON f.v = cur.node
  WHERE cur.it < 300
),
final AS (SELECT node, score / sum(score) OVER () AS score FROM pr WHERE it = 300)
SELECT node AS slug, score, CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS position FROM final
