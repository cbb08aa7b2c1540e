-- standalone
WITH RECURSIVE e AS (SELECT DISTINCT from_node AS src, to_node AS dst FROM lineage_edges),
all_nodes AS (SELECT node_id AS node FROM lineage_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
c(root, node) AS (
    SELECT src, dst FROM e
    UNION
    SELECT c.root, e.dst FROM c JOIN e ON e.src = c.node
),
cyclic AS (SELECT node FROM c WHERE root = node),
tainted AS (SELECT node FROM cyclic UNION SELECT c.node FROM c JOIN cyclic y ON c.root = y.node),
clean AS (SELECT node FROM all_nodes EXCEPT SELECT node FROM tainted),
ce AS (
    SELECT * FROM e
    WHERE src IN (SELECT node FROM clean) AND dst IN (SELECT node FROM clean)
),
d(node, depth) USING KEY (node) AS (
    SELECT node, 1 FROM clean WHERE node NOT IN (SELECT dst FROM ce)
    UNION
    SELECT ce.dst, max(d.depth) + 1 FROM d JOIN ce ON ce.src = d.node GROUP BY ce.dst
)
SELECT n.node_id, n.node_type, n.layer,
       (SELECT count(*) FROM c WHERE c.node = n.node_id AND c.root <> n.node_id) AS upstream_count,
       (SELECT count(*) FROM c WHERE c.root = n.node_id AND c.node <> n.node_id) AS downstream_count,
       NOT EXISTS (SELECT 1 FROM e WHERE e.src = n.node_id) AS is_leaf,
       n.tests, CAST(d.depth AS INTEGER) AS depth
FROM lineage_nodes n LEFT JOIN d ON d.node = n.node_id
