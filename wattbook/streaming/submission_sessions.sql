-- Spells of contact per meter: more than 24 hours without a submission end one.
WITH s AS (SELECT DISTINCT seq, meter_id, received_at FROM submissions WHERE meter_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN received_at - lag(received_at) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
  FROM s WINDOW w AS (PARTITION BY meter_id ORDER BY received_at, seq)
), n AS (SELECT *, sum(starts) OVER (PARTITION BY meter_id ORDER BY received_at, seq) AS session FROM g)
SELECT meter_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS submissions
FROM n GROUP BY meter_id, session
