-- One row per column description, flag and source column.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), described AS (
    SELECT export_id, c, c ->> '$.flags[*]' AS flag_list, c ->> '$.computationStrategy.source_columns[*]' AS sources
    FROM documents, unnest(json_extract(body, '$.meta.view.columns[*]')) AS listed(c) WHERE json_type(c) = 'OBJECT'
), flagged AS (
    SELECT *, unnest(CASE WHEN len(flag_list) > 0 THEN flag_list ELSE [NULL] END) AS flags FROM described
)
SELECT export_id, c ->> 'id' AS id, c ->> 'name' AS name, c ->> 'dataTypeName' AS data_type_name,
    c ->> 'fieldName' AS field_name, c ->> 'position' AS "position", flags, c ->> 'renderTypeName' AS render_type_name,
    c ->> 'tableColumnId' AS table_column_id,
    unnest(CASE WHEN len(sources) > 0 THEN sources ELSE [NULL] END) AS source_columns,
    c ->> '$.computationStrategy.type' AS type, c ->> '$.computationStrategy.parameters.region' AS region,
    c ->> '$.computationStrategy.parameters.primary_key' AS primary_key, c ->> 'description' AS description,
    c ->> '$.format.align' AS align
FROM flagged
