-- Energy, meters and lines per place and month.
WITH c AS (
  SELECT cur.rdate, cur.meter_id, p.substation, p.eic, p.name, m.model, m.year, m.serial,
         m.digits, m.ratio, cur.zone, cur.kwh AS cur_kwh, pre.kwh AS pre_kwh,
         (cur.kwh - pre.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT) AS diff,
         ((cur.kwh - pre.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS energy,
         cur.annotation, m.place_id, m.active
  FROM readings cur
  JOIN readings pre
    ON pre.meter_id = cur.meter_id AND pre.zone = cur.zone
   AND pre.rdate = CAST(cur.rdate - INTERVAL 1 MONTH AS DATE) AND pre.kwh IS NOT NULL
  JOIN meters m ON m.meter_id = cur.meter_id
  JOIN places p ON p.place_id = m.place_id
)
SELECT rdate, place_id, name, CAST(coalesce(sum(energy), 0) AS BIGINT) AS energy, count(DISTINCT meter_id) AS meters, count(*) AS lines FROM c GROUP BY rdate, place_id, name
