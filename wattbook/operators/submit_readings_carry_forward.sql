-- As submit_readings, unread due series saved at their previous value.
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
), due AS (SELECT DISTINCT meter_id, zone FROM pend), batch AS (
  SELECT s.*, list_filter([
      CASE WHEN meter_id IS NULL THEN 'meter_id_null' END,
      CASE WHEN zone IS NULL THEN 'zone_null' END,
      CASE WHEN cur_kwh IS NULL THEN 'kwh_null' END,
      CASE WHEN cur_kwh < 0 THEN 'kwh_not_valid' END,
      CASE WHEN zone NOT BETWEEN 1 AND 3 THEN 'zone_not_valid' END,
      CASE WHEN length(annotation) > 32 THEN 'annotation_too_long' END,
      CASE WHEN rdate <> o.o THEN 'wrong_day_in_date' END], lambda x: x IS NOT NULL) AS broken
  FROM submissions s, o
  WHERE date_trunc('month', s.rdate) = o.o
),
win AS (
  SELECT b.meter_id, b.zone, arg_max({'k': b.cur_kwh, 'a': b.annotation}, b.seq) AS w
  FROM batch b WHERE len(b.broken) = 0 AND (b.meter_id, b.zone) IN (SELECT (meter_id, zone) FROM due)
  GROUP BY b.meter_id, b.zone
),
carried AS (
  SELECT p.meter_id, p.zone, max(p.pre_kwh) AS kwh FROM pend p, o
  WHERE (p.meter_id, p.zone) NOT IN (SELECT (meter_id, zone) FROM win)
    AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.rdate = o.o AND r.meter_id = p.meter_id AND r.zone = p.zone)
  GROUP BY p.meter_id, p.zone
)
SELECT r.rdate, r.meter_id, r.zone, r.kwh, r.annotation FROM readings r, o
WHERE r.rdate = o.o AND (r.meter_id, r.zone) NOT IN (SELECT (meter_id, zone) FROM win)
UNION ALL
SELECT o.o, meter_id, zone, w.k, coalesce(w.a, '') FROM win, o
UNION ALL
SELECT o.o, meter_id, zone, kwh, '' FROM carried, o
