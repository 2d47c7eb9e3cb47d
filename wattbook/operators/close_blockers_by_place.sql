-- Missing and due series per place holding up the close.
WITH o AS (SELECT open_month AS o, CAST(open_month - INTERVAL 1 MONTH AS DATE) AS p FROM ledger_period), pend AS (
  SELECT pre.meter_id, pl.substation, pl.eic, pl.name, m.model, m.year, m.serial, m.digits, m.ratio,
         pre.zone, cur.kwh AS cur_kwh, pre.kwh AS pre_kwh,
         (cur.kwh - pre.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT) AS diff,
         ((cur.kwh - pre.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS energy,
         cur.annotation, m.place_id
  FROM readings pre
  JOIN o ON pre.rdate = o.p
  JOIN meters m ON m.meter_id = pre.meter_id AND m.active
  JOIN places pl ON pl.place_id = m.place_id
  LEFT JOIN readings cur ON cur.meter_id = pre.meter_id AND cur.zone = pre.zone AND cur.rdate = o.o
)
SELECT place_id, name,
       count(DISTINCT (meter_id, zone)) FILTER (WHERE cur_kwh IS NULL) AS missing,
       count(DISTINCT (meter_id, zone)) AS due
FROM pend GROUP BY place_id, name HAVING missing > 0
