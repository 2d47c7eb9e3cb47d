-- The statement table as data, with each month's total line.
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
),
pl AS (SELECT DISTINCT rdate, place_id, name FROM c WHERE rdate BETWEEN DATE '2025-10-01' AND DATE '2025-12-01'),
pr AS (SELECT name, max(position) AS pos FROM place_priority GROUP BY name),
ranked AS (
  SELECT pl.rdate, pl.place_id, pl.name,
         CAST(row_number() OVER (PARTITION BY pl.rdate ORDER BY pr.pos ASC NULLS LAST, pl.name ASC NULLS LAST, pl.place_id) AS INTEGER) AS number
  FROM pl LEFT JOIN pr ON pr.name = pl.name
),
z AS (
  SELECT c.*, r.number,
         CAST(row_number() OVER (PARTITION BY c.rdate ORDER BY r.number, c.meter_id, c.zone, c.cur_kwh NULLS FIRST,
                                 c.pre_kwh NULLS FIRST, coalesce(c.annotation, '')) AS INTEGER) AS line
  FROM c JOIN ranked r ON r.rdate = c.rdate AND r.place_id = c.place_id
),
s AS (
  SELECT z.*, min(line) OVER (PARTITION BY rdate, place_id) AS pf, count(*) OVER (PARTITION BY rdate, place_id) AS ps,
         min(line) OVER (PARTITION BY rdate, place_id, meter_id) AS mf, count(*) OVER (PARTITION BY rdate, place_id, meter_id) AS ms
  FROM z
)
SELECT rdate, line, false AS is_total, number, line = pf AS place_first, CAST(CASE WHEN line = pf THEN ps ELSE 0 END AS INTEGER) AS place_span,
       line = mf AS meter_first, CAST(CASE WHEN line = mf THEN ms ELSE 0 END AS INTEGER) AS meter_span,
       name, meter_id, serial, zone, cur_kwh, pre_kwh, diff, energy FROM s
UNION ALL
SELECT rdate, CAST(max(line) + 1 AS INTEGER), true, NULL, false, 0, false, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(coalesce(sum(energy), 0) AS BIGINT) FROM z GROUP BY rdate
