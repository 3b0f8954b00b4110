-- Split nodes and trees per feature.
SELECT feature, count(*) AS splits, count(DISTINCT tree_id) AS trees FROM model_nodes WHERE feature IS NOT NULL AND leaf IS NULL GROUP BY feature
