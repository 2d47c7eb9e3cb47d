-- Energy of closed months before and after late submissions.
WITH win AS (
  SELECT rdate, meter_id, zone, arg_max(cur_kwh, seq) AS kwh FROM submissions
  WHERE rdate < (SELECT open_month FROM ledger_period) AND day(rdate) = 1 AND meter_id IS NOT NULL
    AND zone BETWEEN 1 AND 3 AND cur_kwh >= 0 AND coalesce(length(annotation), 0) <= 32
  GROUP BY ALL
), versions AS (
  SELECT 1 AS v, rdate, meter_id, zone, kwh FROM readings
  UNION ALL SELECT 2, rdate, meter_id, zone, kwh FROM readings ANTI JOIN win USING (rdate, meter_id, zone)
  UNION ALL SELECT 2, rdate, meter_id, zone, kwh FROM win
), lines AS (
  SELECT c.v, c.rdate, c.meter_id, c.zone, m.place_id, coalesce(sum(
           ((c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio
         ), 0) AS energy
  FROM versions c
  JOIN versions r ON r.v = c.v AND r.meter_id = c.meter_id AND r.zone = c.zone
   AND r.rdate = CAST(c.rdate - INTERVAL 1 MONTH AS DATE) AND r.kwh IS NOT NULL
  JOIN meters m ON m.meter_id = c.meter_id
  JOIN places p ON p.place_id = m.place_id
  GROUP BY ALL
), b AS (SELECT * FROM lines WHERE v = 1), a AS (SELECT * FROM lines WHERE v = 2)
SELECT rdate, meter_id, zone, place_id, b.energy AS energy_before, a.energy AS energy_after
FROM b FULL JOIN a USING (rdate, meter_id, zone, place_id)
WHERE b.energy IS DISTINCT FROM a.energy
