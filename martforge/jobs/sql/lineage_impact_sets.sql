-- standalone
WITH RECURSIVE e AS (SELECT DISTINCT from_node AS src, to_node AS dst FROM lineage_edges),
r(root_id, node_id, depth) USING KEY (root_id, node_id) AS (
    SELECT n.node_id, e.dst, 1 FROM lineage_nodes n JOIN e ON e.src = n.node_id
    WHERE n.node_type = 'source'
    UNION
    SELECT r.root_id, e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.node_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.root_id = r.root_id AND x.node_id = e.dst)
)
SELECT root_id, node_id, CAST(depth AS INTEGER) AS depth FROM r
