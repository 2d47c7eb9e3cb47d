-- Energy per place in the last closed month and a year earlier.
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
), o AS (SELECT open_month AS o, CAST(open_month - INTERVAL 1 MONTH AS DATE) AS p FROM ledger_period)
SELECT place_id, name,
  CASE WHEN count(*) FILTER (WHERE rdate = o.p) > 0 THEN CAST(coalesce(sum(energy) FILTER (WHERE rdate = o.p), 0) AS BIGINT) END AS energy,
  CASE WHEN count(*) FILTER (WHERE rdate = CAST(o.p - INTERVAL 12 MONTH AS DATE)) > 0
       THEN CAST(coalesce(sum(energy) FILTER (WHERE rdate = CAST(o.p - INTERVAL 12 MONTH AS DATE)), 0) AS BIGINT) END AS energy_year_ago
FROM c, o WHERE rdate IN (o.p, CAST(o.p - INTERVAL 12 MONTH AS DATE)) GROUP BY place_id, name
