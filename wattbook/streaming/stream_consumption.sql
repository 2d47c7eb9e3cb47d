-- Consumption from the open month on, with the latest valid submission of each reading.
WITH o AS (SELECT open_month AS o FROM ledger_period), sent AS (
  SELECT rdate, meter_id, zone, arg_max(cur_kwh, seq) AS kwh FROM submissions, o
  WHERE rdate >= o.o AND day(rdate) = 1 AND meter_id IS NOT NULL AND zone BETWEEN 1 AND 3
    AND cur_kwh >= 0 AND coalesce(length(annotation), 0) <= 32
  GROUP BY ALL
), cur AS (
  SELECT * FROM sent
  UNION ALL
  SELECT rdate, meter_id, zone, max(kwh) FROM readings ANTI JOIN sent USING (rdate, meter_id, zone)
  WHERE kwh IS NOT NULL GROUP BY ALL
)
SELECT c.rdate, c.meter_id, c.zone, m.place_id, c.kwh AS cur_kwh, r.kwh AS pre_kwh,
       (c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT) AS diff,
       ((c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS energy
FROM cur c
JOIN o ON c.rdate >= o.o
JOIN cur r ON r.meter_id = c.meter_id AND r.zone = c.zone AND r.rdate = CAST(c.rdate - INTERVAL 1 MONTH AS DATE)
JOIN meters m ON m.meter_id = c.meter_id
JOIN places p ON p.place_id = m.place_id
