-- Series of active meters that dropped out of the cycle.
WITH o AS (SELECT open_month AS o, CAST(open_month - INTERVAL 1 MONTH AS DATE) AS p FROM ledger_period),
last AS (SELECT meter_id, zone, max(rdate) AS last_rdate FROM readings WHERE kwh IS NOT NULL GROUP BY meter_id, zone)
SELECT m.meter_id, m.place_id, l.zone, l.last_rdate FROM meters m JOIN last l ON l.meter_id = m.meter_id, o
WHERE m.active AND l.last_rdate < o.p
UNION ALL
SELECT m.meter_id, m.place_id, NULL, NULL FROM meters m
WHERE m.active AND m.meter_id NOT IN (SELECT meter_id FROM last)
