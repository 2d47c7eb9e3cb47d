-- Consumption lines: each reading paired with the same series' reading exactly
-- one calendar month earlier (known kwh), with meter and place columns.
SELECT c.rdate, c.meter_id, p.substation, p.eic, p.name, m.model, m.year, m.serial,
       m.digits, m.ratio, c.zone, c.kwh AS cur_kwh, r.kwh AS pre_kwh,
       (c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT) AS diff,
       ((c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS energy,
       c.annotation
FROM readings c
JOIN readings r
  ON r.meter_id = c.meter_id AND r.zone = c.zone
 AND r.rdate = CAST(c.rdate - INTERVAL 1 MONTH AS DATE)
 AND r.kwh IS NOT NULL
JOIN meters m ON m.meter_id = c.meter_id
JOIN places p ON p.place_id = m.place_id
