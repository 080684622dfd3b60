-- Each insert and update with what the full export knows of it.
WITH changes AS (
    SELECT DISTINCT * FROM registration_changes
), vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
)
SELECT change_id, dol_vehicle_id, c.postal_code,
    CASE WHEN changed_at::date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
        THEN strftime(changed_at, '%Y%m%d')::int END AS date_key,
    EXISTS (
        FROM ev_registration r
        WHERE (r.county, r.city, r.state, r.postal_code) IS NOT DISTINCT FROM (c.county, c.city, c.state, c.postal_code)
    ) AS address_known,
    v.sid IS NOT NULL AS vehicle_known, v.postal_code AS export_postal_code
FROM changes c LEFT JOIN vehicles v USING (dol_vehicle_id) WHERE op <> 'delete'
