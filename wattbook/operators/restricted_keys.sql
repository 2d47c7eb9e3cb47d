-- Proposed deletions still referred to by readings.
SELECT meter_id, count(*) AS readings FROM readings
WHERE meter_id IN (SELECT meter_id FROM retirements WHERE meter_id IS NOT NULL AND meter_id <> 0) GROUP BY meter_id
