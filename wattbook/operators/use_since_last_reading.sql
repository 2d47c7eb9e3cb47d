-- Each submission's use since the latest earlier reading of its series.
WITH r AS (SELECT meter_id, zone, rdate, max(kwh) AS kwh FROM readings WHERE kwh IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT seq, rdate, meter_id, zone, cur_kwh FROM submissions WHERE zone IS NOT NULL),
p AS (
  SELECT s.*, m.ratio, CAST(power(10, m.digits) AS BIGINT) AS size, r.rdate AS previous_rdate, r.kwh AS pre_kwh
  FROM s JOIN meters m ON m.meter_id = s.meter_id
  ASOF LEFT JOIN r ON r.meter_id = s.meter_id AND r.zone = s.zone AND s.rdate > r.rdate
)
SELECT seq, rdate, meter_id, zone, cur_kwh, previous_rdate, pre_kwh, rdate - previous_rdate AS days,
       (cur_kwh - pre_kwh + size) % size AS diff, ((cur_kwh - pre_kwh + size) % size) * ratio AS energy
FROM p
