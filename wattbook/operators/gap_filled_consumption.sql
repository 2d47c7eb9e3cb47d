-- Use between successive readings of a series, spread over the months between them.
WITH months AS (
    SELECT meter_id, zone, rdate, max(kwh) AS kwh
    FROM readings WHERE day(rdate) = 1 AND kwh >= 0 GROUP BY ALL
), steps AS (
    SELECT *, lag(rdate) OVER s AS from_date, lag(kwh) OVER s AS from_kwh
    FROM months WINDOW s AS (PARTITION BY meter_id, zone ORDER BY rdate)
), uses AS (
    SELECT s.*, m.place_id, date_diff('month', from_date, rdate) AS n,
           ((kwh - from_kwh + CAST(power(10, m.digits) AS BIGINT)) % CAST(power(10, m.digits) AS BIGINT)) * m.ratio AS use
    FROM steps s JOIN meters m USING (meter_id) JOIN places p ON p.place_id = m.place_id
    WHERE from_date IS NOT NULL
)
SELECT CAST(from_date + to_months(CAST(k AS INTEGER)) AS DATE) AS rdate, meter_id, zone, place_id,
       use / n AS energy, n > 1 AS estimated
FROM uses, unnest(range(1, n + 1)) AS t(k)
