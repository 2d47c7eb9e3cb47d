-- Readings at or above their register size.
SELECT DISTINCT r.rdate, r.meter_id, r.zone, r.kwh, m.digits FROM readings r JOIN meters m ON m.meter_id = r.meter_id
WHERE r.kwh IS NOT NULL AND CAST(r.kwh AS DOUBLE) >= power(10, m.digits)
