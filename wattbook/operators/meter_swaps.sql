-- Retired meters and the meters at the same place that started in their last month.
WITH s AS (SELECT meter_id, min(rdate) AS first_rdate, max(rdate) AS last_rdate FROM readings GROUP BY meter_id),
x AS (SELECT s.*, m.place_id, m.active FROM s JOIN meters m USING (meter_id))
SELECT o.place_id, o.meter_id AS old_meter_id, n.meter_id AS new_meter_id, o.last_rdate AS rdate
FROM x o JOIN x n ON n.place_id = o.place_id AND n.first_rdate = o.last_rdate AND n.meter_id <> o.meter_id
WHERE NOT o.active
