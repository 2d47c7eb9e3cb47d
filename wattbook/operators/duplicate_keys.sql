-- Unique-key values held by more than one row.
SELECT 'places' AS table_name, 'place_id' AS key_name, CAST(place_id AS VARCHAR) AS key, count(*) AS rows FROM places GROUP BY place_id HAVING count(*) > 1
UNION ALL SELECT 'places', 'name', name, count(*) FROM places WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'meters', 'meter_id', CAST(meter_id AS VARCHAR), count(*) FROM meters GROUP BY meter_id HAVING count(*) > 1
UNION ALL SELECT 'readings', 'reading_key', concat_ws('/', coalesce(strftime(rdate, '%Y-%m-%d'), 'NULL'), coalesce(CAST(meter_id AS VARCHAR), 'NULL'), coalesce(CAST(zone AS VARCHAR), 'NULL')), count(*) FROM readings GROUP BY rdate, meter_id, zone HAVING count(*) > 1
