-- Submissions, series and arrival span per reading month.
SELECT rdate, count(DISTINCT seq) AS submissions,
       count(DISTINCT (meter_id, zone)) FILTER (WHERE meter_id IS NOT NULL AND zone IS NOT NULL) AS series,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM submissions GROUP BY rdate
