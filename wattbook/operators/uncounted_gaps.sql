-- Readings with no known reading exactly one month before.
WITH k AS (SELECT DISTINCT rdate, meter_id, zone FROM readings WHERE kwh IS NOT NULL AND meter_id IN (SELECT meter_id FROM meters))
SELECT a.rdate, a.meter_id, a.zone,
       (SELECT max(b.rdate) FROM k b WHERE b.meter_id = a.meter_id AND b.zone = a.zone AND b.rdate < a.rdate) AS previous_rdate
FROM k a
WHERE NOT EXISTS (SELECT 1 FROM k b WHERE b.meter_id = a.meter_id AND b.zone = a.zone
                  AND b.rdate = CAST(a.rdate - INTERVAL 1 MONTH AS DATE))
