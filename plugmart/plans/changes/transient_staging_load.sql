-- One audit row per load.
SELECT load_date, count(*) AS staged_rows, count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (op = 'delete') AS deletes, count(DISTINCT dol_vehicle_id) AS vehicles,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM registration_changes GROUP BY load_date
