-- The open month's readings after storing the latest submission of each due series.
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
), due AS (SELECT DISTINCT meter_id, zone FROM pend),
win AS (
  SELECT s.meter_id, s.zone, arg_max({'k': s.cur_kwh, 'a': s.annotation}, s.seq) AS w
  FROM submissions s, o
  WHERE s.rdate = o.o AND s.meter_id IS NOT NULL AND s.zone IS NOT NULL AND s.cur_kwh IS NOT NULL
    AND (s.meter_id, s.zone) IN (SELECT (meter_id, zone) FROM due)
  GROUP BY s.meter_id, s.zone
)
SELECT r.rdate, r.meter_id, r.zone, r.kwh, r.annotation FROM readings r, o
WHERE r.rdate = o.o AND (r.meter_id, r.zone) NOT IN (SELECT (meter_id, zone) FROM win)
UNION ALL
SELECT o.o, meter_id, zone, w.k, coalesce(w.a, '') FROM win, o
