-- Energy by month, substation and place with all subtotals, for each month and over all.
WITH lines AS (
  SELECT c.rdate, p.substation, p.place_id,
         ((c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS energy
  FROM readings c
  JOIN readings r
    ON r.meter_id = c.meter_id AND r.zone = c.zone
   AND r.rdate = CAST(c.rdate - INTERVAL 1 MONTH AS DATE)
   AND r.kwh IS NOT NULL
  JOIN meters m ON m.meter_id = c.meter_id
  JOIN places p ON p.place_id = m.place_id
)
SELECT CASE WHEN grouping(rdate) = 0 THEN 'month' ELSE 'all' END AS period,
       CASE WHEN grouping(place_id) = 0 THEN 'place' WHEN grouping(substation) = 0 THEN 'substation'
            ELSE 'total' END AS level,
       rdate, substation, place_id, CAST(coalesce(sum(energy), 0) AS BIGINT) AS energy, count(*) AS lines
FROM lines
GROUP BY GROUPING SETS ((rdate, substation, place_id), (rdate, substation), (rdate),
                        (substation, place_id), (substation), ())
