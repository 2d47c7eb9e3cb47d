-- Statement place numbers, priority places first.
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
)
SELECT rdate, place_id, name, number FROM ranked
