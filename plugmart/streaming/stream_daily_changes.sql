-- Changes per day and kind.
WITH changes AS (
    SELECT DISTINCT * FROM registration_changes
)
SELECT changed_at::date AS date, op, count(*) AS changes,
    count(*) FILTER (load_date > date_trunc('month', changed_at) + INTERVAL 1 MONTH) AS late_changes,
    max(load_date) AS last_load
FROM changes GROUP BY ALL
