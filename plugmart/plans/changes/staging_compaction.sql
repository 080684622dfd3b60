-- The three newest loads in full, and each vehicle's last change among the others.
WITH changes AS (
    SELECT DISTINCT * FROM registration_changes
), tiered AS (
    SELECT change_id, load_date, changed_at, op, dol_vehicle_id,
        CASE WHEN dense_rank() OVER (ORDER BY load_date DESC) <= 3 THEN 'recent' ELSE 'compacted' END AS tier
    FROM changes
)
SELECT * FROM tiered
QUALIFY tier = 'recent' OR dol_vehicle_id IS NOT NULL
    AND row_number() OVER (PARTITION BY tier, dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
