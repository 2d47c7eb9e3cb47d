-- Meters in service, started and ended in each month.
WITH span AS (
  SELECT m.meter_id, m.active, date_trunc('month', min(r.rdate)) AS f, date_trunc('month', max(r.rdate)) AS l
  FROM readings r JOIN meters m ON m.meter_id = r.meter_id GROUP BY ALL
), month AS (
  SELECT CAST(unnest(generate_series(min(f)::TIMESTAMP,
           greatest(max(l), (SELECT date_trunc('month', open_month) FROM ledger_period))::TIMESTAMP,
           INTERVAL 1 MONTH)) AS DATE) AS rdate FROM span
)
SELECT rdate, count(*) FILTER (f <= rdate AND (active OR l >= rdate)) AS meters,
       count(*) FILTER (f = rdate) AS started, count(*) FILTER (l = rdate AND NOT active) AS ended
FROM month, span GROUP BY rdate
