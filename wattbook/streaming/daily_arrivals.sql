-- Distinct submissions per day of arrival.
SELECT CAST(received_at AS DATE) AS day, count(DISTINCT seq) AS submissions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM submissions GROUP BY ALL
