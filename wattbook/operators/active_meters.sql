-- Active meters with their place, NULLs shown as 0 or ''.
SELECT m.meter_id, coalesce(p.substation, 0) AS substation, coalesce(p.eic, '') AS eic, p.name,
       coalesce(m.model, '') AS model, coalesce(m.year, 0) AS year, m.serial, m.digits, m.ratio
FROM meters m JOIN places p ON p.place_id = m.place_id WHERE m.active ORDER BY p.name, m.meter_id
