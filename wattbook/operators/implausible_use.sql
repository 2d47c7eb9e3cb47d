-- Consumption lines with negative use, or over 10 times their series' median use.
WITH lines AS (
    SELECT c.rdate, c.meter_id, m.place_id, c.zone, r.kwh AS pre_kwh, c.kwh AS cur_kwh, m.ratio,
           (c.kwh - r.kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT) AS diff
    FROM readings c
    JOIN readings r
      ON r.meter_id = c.meter_id AND r.zone = c.zone
     AND r.rdate = CAST(c.rdate - INTERVAL 1 MONTH AS DATE)
     AND r.kwh IS NOT NULL
    JOIN meters m ON m.meter_id = c.meter_id
    JOIN places p ON p.place_id = m.place_id
), usual AS (
    SELECT meter_id, zone, CAST(median(diff) AS DOUBLE) AS usual FROM lines GROUP BY meter_id, zone
)
SELECT rdate, meter_id, place_id, zone, pre_kwh, cur_kwh, diff, diff * ratio AS energy, usual
FROM lines JOIN usual USING (meter_id, zone)
WHERE diff < 0 OR diff > 10 * greatest(usual, 1)
