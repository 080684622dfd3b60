-- One row per described column of a data set, flag and source column.
WITH flagged AS (
    SELECT * EXCLUDE (flags), computationStrategy.source_columns AS sources,
        unnest(CASE WHEN len(flags) > 0 THEN flags ELSE [NULL] END) AS flag
    FROM dataset_columns
)
SELECT dataset_id, id, name, dataTypeName AS data_type_name, fieldName AS field_name, "position", flag AS flags,
    renderTypeName AS render_type_name, tableColumnId AS table_column_id,
    unnest(CASE WHEN len(sources) > 0 THEN sources ELSE [NULL] END) AS source_columns,
    computationStrategy.type AS type, computationStrategy.parameters.region AS region,
    computationStrategy.parameters.primary_key AS primary_key, description, format.align AS align
FROM flagged
