-- Entry sheet with the latest edits laid over it, by the draft rule.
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
), sheet AS (
  SELECT meter_id, coalesce(substation, 0) AS substation, coalesce(eic, '') AS eic, name,
         coalesce(model, '') AS model, coalesce(year, 0) AS year, serial, digits, ratio, zone,
         coalesce(cur_kwh, pre_kwh) AS cur_kwh, pre_kwh, coalesce(diff, 0) AS diff,
         coalesce(energy, 0) AS energy, coalesce(annotation, '') AS annotation
  FROM pend
), edits AS (
  SELECT meter_id, zone, arg_max({'k': cur_kwh, 'a': annotation}, seq) AS e
  FROM submissions, o
  WHERE rdate = o.o AND meter_id IS NOT NULL AND zone IS NOT NULL
  GROUP BY meter_id, zone
), draft AS (
  SELECT s.meter_id, s.substation, s.eic, s.name, s.model, s.year, s.serial, s.digits, s.ratio, s.zone,
         coalesce(e.e.k, s.cur_kwh) AS cur_kwh, s.pre_kwh,
         CASE WHEN coalesce(e.e.k, s.cur_kwh) - s.pre_kwh < 0
              THEN coalesce(e.e.k, s.cur_kwh) - s.pre_kwh + CAST(power(10, s.digits) AS BIGINT)
              ELSE coalesce(e.e.k, s.cur_kwh) - s.pre_kwh END AS diff,
         coalesce(e.e.a, s.annotation) AS annotation
  FROM sheet s LEFT JOIN edits e ON e.meter_id = s.meter_id AND e.zone = s.zone
)
SELECT meter_id, substation, eic, name, model, year, serial, digits, ratio, zone, cur_kwh, pre_kwh, diff, diff * ratio AS energy, annotation FROM draft ORDER BY name, meter_id, zone
