-- Counts over each data set's column descriptions.
WITH sources AS (
    SELECT DISTINCT dataset_id, unnest(computationStrategy.source_columns) AS fieldName FROM dataset_columns
), unknown AS (
    SELECT * FROM sources ANTI JOIN dataset_columns USING (dataset_id, fieldName) WHERE fieldName IS NOT NULL
), repeated AS (
    SELECT dataset_id FROM dataset_columns GROUP BY dataset_id, fieldName HAVING count(fieldName) > 1
)
SELECT dataset_id, count(*) AS described, count(*) FILTER (list_contains(flags, 'hidden')) AS hidden,
    count(computationStrategy.type) AS computed, count(format.align) AS aligned,
    count(DISTINCT computationStrategy.parameters.region) AS regions,
    (SELECT count(*) FROM repeated r WHERE r.dataset_id = d.dataset_id) AS repeated_names,
    (SELECT count(*) FROM unknown u WHERE u.dataset_id = d.dataset_id) AS unknown_sources
FROM dataset_columns d GROUP BY dataset_id
