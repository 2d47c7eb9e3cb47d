-- The meters table after retiring the requested ids.
SELECT meter_id, place_id,
       CASE WHEN meter_id IN (SELECT meter_id FROM retirements WHERE meter_id IS NOT NULL AND meter_id <> 0) THEN false ELSE active END AS active,
       model, year, serial, digits, ratio
FROM meters
