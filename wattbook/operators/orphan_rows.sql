-- Meters without their place and readings without their meter.
SELECT DISTINCT 'meters' AS table_name, CAST(meter_id AS VARCHAR) AS key, place_id AS parent_id FROM meters
WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM places)
UNION
SELECT DISTINCT 'readings', concat_ws('/', coalesce(strftime(rdate, '%Y-%m-%d'), 'NULL'), coalesce(CAST(meter_id AS VARCHAR), 'NULL'), coalesce(CAST(zone AS VARCHAR), 'NULL')), meter_id FROM readings
WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters)
