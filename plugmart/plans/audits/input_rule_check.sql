-- Nulls in required columns, identifiers that repeat, and identifiers whose rows are not copies of each other.
WITH nulls AS (
    SELECT 'ev_registration' AS table_name,
        count(*) - count(COLUMNS(['sid', 'id', 'position', 'created_at', 'updated_at']))
    FROM ev_registration
    UNION ALL BY NAME
    SELECT 'ev_registration_prior' AS table_name,
        count(*) - count(COLUMNS(['sid', 'id', 'position', 'created_at', 'updated_at']))
    FROM ev_registration_prior
    UNION ALL BY NAME
    SELECT 'registration_changes' AS table_name, count(*) - count(COLUMNS(
        ['change_id', 'load_date', 'changed_at', 'op', 'sid', 'id', 'position', 'created_at', 'updated_at']
    ))
    FROM registration_changes
    UNION ALL BY NAME
    SELECT 'registration_exports' AS table_name, count(*) - count(COLUMNS(['export_id', 'fetched_at']))
    FROM registration_exports
    UNION ALL BY NAME
    SELECT 'dataset_columns' AS table_name, count(*) - count(dataset_id) AS dataset_id FROM dataset_columns
    UNION ALL BY NAME
    SELECT 'ev_sales' AS table_name, count(*) - count(outlet_id) AS outlet_id FROM ev_sales
    UNION ALL BY NAME
    SELECT 'sales_files' AS table_name, count(*) - count(COLUMNS(['file_id', 'outlet_id', 'received_at']))
    FROM sales_files
), findings AS (
    SELECT table_name, 'required' AS rule, column_name, violations
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations)
    UNION ALL
    SELECT 'registration_exports', 'unique', 'export_id', count(*)
    FROM (SELECT 1 FROM registration_exports GROUP BY export_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'sales_files', 'unique', 'file_id', count(*)
    FROM (SELECT 1 FROM sales_files GROUP BY file_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'ev_registration', 'alike', 'sid', count(*)
    FROM (SELECT 1 FROM (SELECT DISTINCT * FROM ev_registration) GROUP BY sid HAVING count(*) > 1)
    UNION ALL
    SELECT 'ev_registration_prior', 'alike', 'sid', count(*)
    FROM (SELECT 1 FROM (SELECT DISTINCT * FROM ev_registration_prior) GROUP BY sid HAVING count(*) > 1)
    UNION ALL
    SELECT 'registration_changes', 'alike', 'change_id', count(*)
    FROM (SELECT 1 FROM (SELECT DISTINCT * FROM registration_changes) GROUP BY change_id HAVING count(*) > 1)
)
SELECT *, violations = 0 AS holds FROM findings
