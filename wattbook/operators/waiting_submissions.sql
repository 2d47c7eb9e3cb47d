-- Submissions for months after the open month, one row per seq.
SELECT DISTINCT seq, received_at, rdate, meter_id, zone, cur_kwh, annotation FROM submissions WHERE rdate >= (SELECT CAST(open_month + INTERVAL 1 MONTH AS DATE) FROM ledger_period)
