-- Transitive start-up dependencies with shortest and longest simple path lengths.
WITH RECURSIVE edges AS (
  SELECT DISTINCT name AS node, unnest(depends_on) AS dep FROM containers
), paths(node, ancestor, hops, visited) AS (
  SELECT node, dep, 1, [node, dep] FROM edges WHERE dep IS NOT NULL AND node <> dep
  UNION ALL
  SELECT p.node, e.dep, p.hops + 1, list_append(p.visited, e.dep)
  FROM paths p JOIN edges e ON p.ancestor = e.node
  WHERE NOT list_contains(p.visited, e.dep)
)
SELECT node, ancestor, CAST(min(hops) AS INTEGER) AS min_hops, CAST(max(hops) AS INTEGER) AS max_hops
FROM paths GROUP BY node, ancestor
