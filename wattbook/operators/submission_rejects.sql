-- Rejected rows of the open month's batch, one row per rule.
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
), batch AS (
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
due AS (SELECT DISTINCT meter_id, zone FROM pend)
SELECT DISTINCT seq, meter_id, zone, rule FROM (
  SELECT seq, meter_id, zone, unnest(broken) AS rule FROM batch WHERE len(broken) > 0
  UNION ALL
  SELECT seq, meter_id, zone, 'not_due' FROM batch b
  WHERE len(broken) = 0 AND NOT EXISTS (SELECT 1 FROM due d WHERE d.meter_id = b.meter_id AND d.zone = b.zone)
)
