-- What each load adds to each month.
WITH changes AS (
    SELECT DISTINCT * FROM registration_changes
)
SELECT load_date, date_trunc('month', changed_at)::date AS month, count(*) AS added,
    sum(count(*)) OVER in_order::bigint AS stored_rows, row_number() OVER in_order > 1 AS reopened,
    max(load_date - changed_at::date)::int AS max_delay_days
FROM changes GROUP BY load_date, month
WINDOW in_order AS (PARTITION BY month ORDER BY load_date)
