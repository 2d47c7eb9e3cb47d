-- Serials carried by two or more meters.
SELECT serial, count(DISTINCT meter_id) AS meters, count(DISTINCT place_id) AS places, min(meter_id) AS first_meter_id
FROM meters WHERE serial IS NOT NULL AND serial <> '' GROUP BY serial HAVING count(DISTINCT meter_id) >= 2
