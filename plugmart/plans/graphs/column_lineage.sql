-- Every field that a field reaches through its sources, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT dataset_id, fieldName AS field_name, source_field
    FROM dataset_columns, unnest(computationStrategy.source_columns) AS sources(source_field)
    WHERE fieldName IS NOT NULL AND source_field IS NOT NULL
), paths(dataset_id, field_name, source_field, depth) USING KEY (dataset_id, field_name, source_field) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.dataset_id, p.field_name, e.source_field, p.depth + 1
    FROM paths p JOIN edges e ON e.dataset_id = p.dataset_id AND e.field_name = p.source_field
    ANTI JOIN recurring.paths k
        ON k.dataset_id = p.dataset_id AND k.field_name = p.field_name AND k.source_field = e.source_field
)
SELECT *, CASE
    WHEN EXISTS (FROM edges e WHERE e.dataset_id = p.dataset_id AND e.field_name = p.source_field) THEN 'computed'
    WHEN EXISTS (FROM dataset_columns c WHERE c.dataset_id = p.dataset_id AND c.fieldName = p.source_field) THEN 'plain'
    ELSE 'unknown' END AS source_kind
FROM paths p
