-- What each distinct retirement request did.
SELECT r.meter_id, CASE WHEN r.meter_id IS NULL OR r.meter_id = 0 THEN 'missing meter'
                        WHEN m.meter_id IS NULL THEN 'unknown'
                        WHEN m.active THEN 'retired' ELSE 'already retired' END AS outcome
FROM (SELECT DISTINCT meter_id FROM retirements) r LEFT JOIN meters m ON m.meter_id = r.meter_id
