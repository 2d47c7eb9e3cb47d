-- Submissions for closed months, one row per seq.
SELECT DISTINCT seq, received_at, rdate, meter_id, zone, cur_kwh, annotation FROM submissions WHERE rdate < (SELECT open_month FROM ledger_period)
